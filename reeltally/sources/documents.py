"""Parse JSON response bodies, recording a failure reason per row instead of raising an error."""

from pyspark.sql import DataFrame

from reeltally.sources.schemas import DocumentFormat

HTTP_OK = 200

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'misfit'
)"""


def decode(responses_df: DataFrame, doc_format: DocumentFormat) -> DataFrame:
    """Parse the JSON ``body`` of each response. The input must also have a ``status`` column.

    Adds ``document``, its list as ``elements``, and ``failure``: ``bad_status``, ``bad_json`` or null.
    ``elements`` is null on failure or if the document has no list. An element that is not a JSON
    object keeps its position, with null fields.

    A body that matches the declared schema is parsed once. Only the others are parsed again, to distinguish
    malformed JSON from valid JSON with a different schema.
    """
    body_schema = doc_format.layout.format(element=doc_format.element).replace(
        "STRUCT<", "STRUCT<seal: STRING, ", 1
    )
    typed_expr = _parse_with_sentinels(body_schema, """'{"seal":"', seal, '"}'""")
    untyped_expr = _parse_with_sentinels("STRING", """'"', seal, '"'""")
    hashed_df = responses_df.selectExpr("*", "md5(body) AS seal")
    # The generator blocks predicate pushdown. Filters pushed through a plain projection would parse the body again.
    parsed_df = hashed_df.selectExpr(
        "*", f"explode(array(IF(status = {HTTP_OK}, {typed_expr}, NULL))) AS parsed"
    )
    validated_df = parsed_df.selectExpr(
        "*",
        "get(parsed.bodies, 1) AS document",
        f"""CASE
            WHEN status IS DISTINCT FROM {HTTP_OK} THEN 'bad_status'
            WHEN {_is_fully_parsed("parsed", ".seal")} THEN NULL
            WHEN exists(array({untyped_expr}), untyped -> {_is_fully_parsed("untyped")}) THEN NULL
            ELSE 'bad_json'
        END AS failure""",
    )
    return validated_df.selectExpr(
        "* EXCEPT (parsed, seal)",
        f"""CASE
            WHEN failure IS NOT NULL THEN NULL
            WHEN parsed.misfit IS NULL THEN document.{doc_format.list_path}
            ELSE transform({raw_elements_sql(doc_format)}, raw -> from_json(raw, '{doc_format.element}'))
        END AS elements""",
    )


def raw_elements_sql(doc_format: DocumentFormat) -> str:
    """Return SQL that extracts the list in ``body`` as raw JSON strings, including fields not in the schema."""
    return f"from_json(body, '{doc_format.layout.format(element='STRING')}').{doc_format.list_path}"


def _parse_with_sentinels(body_type: str, sentinel_sql: str) -> str:
    """Return SQL that parses ``body`` as an array element between two sentinels, to detect trailing text.

    ``from_json`` ignores any text after the first value. The sentinels hold the body's own hash, which the body
    cannot contain, so if both are parsed into the same array, the body did not close that array early.
    """
    wrapped_expr = f"""concat('{{"bodies":[', {sentinel_sql}, ',', body, ',', {sentinel_sql}, ']}}')"""
    return f"from_json({wrapped_expr}, 'bodies ARRAY<{body_type}>, misfit STRING', {_STRICT_JSON_OPTIONS})"


def _is_fully_parsed(parsed_col: str, sentinel_field: str = "") -> str:
    sentinel_checks = (
        f"get({parsed_col}.bodies, {index}){sentinel_field} = seal" for index in (0, 2)
    )
    return f"{parsed_col}.misfit IS NULL AND size({parsed_col}.bodies) = 3 AND {' AND '.join(sentinel_checks)}"
