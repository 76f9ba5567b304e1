"""Parse incremental deliveries: JSON pages from the permit service and CSV files of sales.

Each delivery arrives as one row whose ``body`` holds the whole response or file. Deliveries are
deduplicated by ID. Malformed input is returned as rejected rows rather than failing the job.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat,
    element_at,
    expr,
    from_json,
    get,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from permitscape.functions.arrays import let, running
from permitscape.runtime.scratch import materialize
from permitscape.sources.raw import blanks_to_null
from permitscape.sources.schemas import PERMITS, SALES

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_TOKEN = rf'{_JSON_STRING}|[\[\]{{}}]|[\s,:]++|[^"\[\]{{}}\s,:]++'
# Matches a permit field whose value is neither a string nor null, with possible false positives.
# Any key with a \u escape is included because it could decode to a permit field name.
_NON_STRING_VALUE_PATTERN = (
    rf'(?:"(?:{"|".join(PERMITS.fields)})|\\u\w{{4,20}})"\s*+:\s*+[^"n]'
)

# RFC 4180 patterns. Possessive quantifiers keep matching linear and avoid stack overflows on long
# input. An unclosed quote extends to the end of the file.
_CSV_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_CSV_FIELD = rf'(?:"{_CSV_QUOTED_CONTENT}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_CSV_RECORD = rf"(?=[^\r\n]|\r(?!\n)){_CSV_FIELD}(?:,{_CSV_FIELD})*+"
_UNCLOSED_FIELD = rf'\A"{_CSV_QUOTED_CONTENT}\z'
_QUOTED_FIELD = rf'\A"({_CSV_QUOTED_CONTENT})"'
_BYTE_ORDER_MARK = "\ufeff"


class ParsedDeliveries(NamedTuple):
    """Raw records parsed from deliveries, and the input rejected as malformed."""

    records: DataFrame
    rejected: DataFrame


def parse_permit_pages(pages_df: DataFrame) -> ParsedDeliveries:
    """Parse JSON pages into raw permit rows with ``page_id``, ``fetched_at`` and ``record_no``.

    A page is rejected unless its whole body is a JSON array of objects. There is no way to tell
    what a truncated page lost, so even its complete records are excluded.
    """
    parsed_df = materialize(
        _with_page_records(pages_df.dropDuplicates(["page_id"])).withColumn(
            "body", when(isnull("records"), col("body"))
        )
    )
    records_df = parsed_df.select(
        "page_id", "fetched_at", posexplode("records").alias("position", "record")
    ).selectExpr("page_id", "fetched_at", "position + 1 AS record_no", "record.*")
    rejected_df = parsed_df.filter("records IS NULL").drop("records")
    return ParsedDeliveries(blanks_to_null(records_df, PERMITS), rejected_df)


def parse_sale_files(files_df: DataFrame) -> ParsedDeliveries:
    """Parse CSV files into raw sale rows with ``file_id``, ``fetched_at`` and ``record_no``.

    Columns are resolved by name from each file's header. Records with too few fields are padded
    with nulls; those with too many fields or an unclosed quote are rejected.
    """
    has_bom = col("body").startswith(_BYTE_ORDER_MARK)
    csv_text = when(has_bom, substr("body", lit(2))).otherwise(col("body"))
    positions = transform(
        lit(list(SALES.fields)),
        lambda name: array_position("header", name).cast("int") - 1,
    )
    metadata_cols = ["file_id", "fetched_at", "record_no"]
    tokenized_df = (
        files_df.dropDuplicates(["file_id"])
        .withColumn("records", regexp_extract_all(csv_text, lit(_CSV_RECORD), 0))
        .withColumn(
            "header", transform(_split_fields(get("records", 0)), _unquote_field)
        )
        .withColumns({"width": size("header"), "positions": positions})
        .select("*", posexplode_outer("records").alias("record_no", "record"))
        .withColumn("fields", _split_fields(col("record")))
    )
    is_malformed = (size("fields") > col("width")) | element_at("fields", -1).rlike(
        _UNCLOSED_FIELD
    )
    values = transform(
        "positions", lambda position: _unquote_field(get("fields", position))
    )
    malformed_record = when(is_malformed, col("record")).alias("record")
    parsed_df = materialize(
        tokenized_df.select(*metadata_cols, malformed_record, values.alias("values"))
    )
    records_df = parsed_df.filter("record_no > 0 AND record IS NULL").selectExpr(
        *metadata_cols,
        *[f"values[{index}] AS {name}" for index, name in enumerate(SALES.fields)],
    )
    return ParsedDeliveries(
        blanks_to_null(records_df, SALES),
        parsed_df.dropna(subset="record").drop("values"),
    )


def _with_page_records(pages_df: DataFrame) -> DataFrame:
    """Add a ``records`` column with the page's parsed objects, or null if the page is malformed.

    By default ``from_json`` accepts a single object and ignores text after the array. To detect
    both, the body is wrapped in an outer array ending in a sentinel, which parses as the second
    element only if the body was exactly one array. ``from_json`` also reformats non-string values
    (``3000000001.0`` becomes ``3.000000001E9``), so the few valid pages that contain any are
    reparsed with those values quoted.
    """
    body = col("body")
    sentinel = xxhash64("body").cast("string")
    wrapped_body = concat(lit("["), body, lit(',[{"borough":"'), sentinel, lit('"}]]'))
    page_schema = (
        f"array<struct<{', '.join(f'{name} string' for name in PERMITS.fields)}>>"
    )
    is_valid = (expr("get(get(_parts, 1), 0).borough") == sentinel) & expr(
        "forall(get(_parts, 0), record -> record IS NOT NULL)"
    )
    reparsed = from_json(
        _quote_non_string_values(body),
        page_schema,
        {"allowUnquotedControlChars": "true"},
    )
    records = when(body.rlike(_NON_STRING_VALUE_PATTERN), reparsed).otherwise(
        get("_parts", 0)
    )
    return (
        pages_df.withColumn(
            "_parts",
            from_json(wrapped_body, f"array<{page_schema}>", _STRICT_JSON_OPTIONS),
        )
        .withColumn("records", when(is_valid, records))
        .drop("_parts")
    )


def _quote_non_string_values(body: Column) -> Column:
    """Quote the numbers, booleans, arrays and objects in each record of a valid JSON page."""
    quote = lit('"')

    def get_depth_delta(token: Column) -> Column:
        return when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)

    def rewrite_token(token: Column, depth_after: Column) -> Column:
        in_record = depth_after == 2
        return (
            when(
                (depth_after == 3) & (get_depth_delta(token) > 0), concat(quote, token)
            )
            .when(depth_after > 2, regexp_replace(token, r'["\\]', r"\\$0"))
            .when(in_record & (get_depth_delta(token) < 0), concat(token, quote))
            .when(in_record & token.rlike(r"\A[-\dtf]"), concat(quote, token, quote))
            .otherwise(token)
        )

    def rebuild_json(tokens: Column) -> Column:
        depths = running(transform(tokens, get_depth_delta))
        return array_join(zip_with(tokens, depths, rewrite_token), "")

    return let(regexp_extract_all(body, lit(_JSON_TOKEN), 0), rebuild_json)


def _split_fields(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(f",({_CSV_FIELD})"), 1)


def _unquote_field(field: Column) -> Column:
    unquoted = replace(regexp_replace(field, _QUOTED_FIELD, "$1"), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
