"""Models trained on past quarters and evaluated on later ones."""
