from reeltally.cli import main

main()
