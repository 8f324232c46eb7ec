"""The crosswalk exchange file: headerless CSV, every value quoted, NULL as \\N.

Lines are built and parsed with Spark expressions rather than the CSV data
source, because the format must tell a NULL (bare ``\\N``) from the text
``\\N`` (quoted) and from the empty string (``""``), which the CSV source
cannot do once quotes are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CROSSWALK_COLUMNS = [
    "uuid", "old_uuid", "old_identifier", "identifier",
    "given_name", "middle_name", "family_name",
    "birthdate", "death_date", "gender",
]
DATE_COLUMNS = {"birthdate", "death_date"}
NULL_MARK = "\\N"

# One field: a quoted value with doubled inner quotes, or the bare NULL mark.
# Possessive, since a backtracking repeat would use stack for every character.
_FIELD = r'("(?:[^"]++|"")*+"|\\N)'
# One record: up to a line feed that no quoted value holds.
_RECORD = r'(?:[^"\n]++|"(?:[^"]++|"")*+"|")++'
RECORDS_PER_FILE = 100_000
_LINE = "^" + _FIELD + "(," + _FIELD + "){" + str(len(CROSSWALK_COLUMNS) - 1) + "}$"


def _encode(c: str) -> F.Column:
    value = F.date_format(F.col(c), "yyyy-MM-dd") if c in DATE_COLUMNS else F.col(c).cast("string")
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(F.col(c).isNull(), F.lit(NULL_MARK)).otherwise(quoted)


def crosswalk_lines(crosswalk: DataFrame) -> DataFrame:
    """One ``line`` per crosswalk row, in the exchange format, without line end."""
    return crosswalk.select(F.concat_ws(",", *[_encode(c) for c in CROSSWALK_COLUMNS]).alias("line"))


def write_crosswalk(crosswalk: DataFrame, path: str) -> str:
    """Write the exchange file to ``path`` (a folder of text parts of bounded size, LF line ends)."""
    crosswalk_lines(crosswalk).write.mode("overwrite").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)
    return path


def _decode(field: F.Column) -> F.Column:
    inner = F.substring(field, F.lit(2), F.length(field) - F.lit(2))
    return F.when(field == F.lit(NULL_MARK), F.lit(None).cast("string")).otherwise(
        F.replace(inner, F.lit('""'), F.lit('"')))


def parse_crosswalk_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` text into the ten typed columns; malformed lines fail the job."""
    fields = F.regexp_extract_all(F.col("line"), F.lit(_FIELD + "(?:,|$)"), F.lit(1))
    checked = lines.select(
        F.when(F.col("line").rlike(_LINE), fields)
        .otherwise(F.raise_error(F.concat(F.lit("malformed crosswalk line: "), F.col("line"))))
        .alias("f"))
    cols = []
    for i, c in enumerate(CROSSWALK_COLUMNS):
        text = _decode(F.col("f")[i])
        if c in DATE_COLUMNS:
            date = F.try_to_date(text, "yyyy-MM-dd")
            text = F.when(text.isNull() | date.isNotNull(), date).otherwise(
                F.raise_error(F.concat(F.lit("bad date in crosswalk: "), text)).cast("date"))
        cols.append(text.alias(c))
    return checked.select(*cols)


def read_crosswalk(spark: SparkSession, path: str) -> DataFrame:
    """Load an exchange file into the typed crosswalk.

    The whole load is refused, before any row is returned, when a line is
    malformed, a date is invalid, or an ``(old_uuid, old_identifier)`` pair
    repeats.  Values may hold line ends, so each file is read whole; files of
    100,000 records, as written here, keep that small.
    """
    records = F.regexp_extract_all("value", F.lit(_RECORD), F.lit(0))
    lines = spark.read.text(path, wholetext=True).select(F.explode(records).alias("line"))
    parsed = parse_crosswalk_lines(lines)
    # Every column is read, so that a bad line or date fails here.
    counts = parsed.groupBy("old_uuid", "old_identifier").agg(
        F.count(F.lit(1)).alias("count"), F.max(F.xxhash64(*parsed.columns)).alias("read"))
    repeated = counts.filter((F.col("count") > 1) | F.col("read").isNull()).limit(1).collect()
    if repeated:
        row = repeated[0]
        raise ValueError(f"crosswalk key repeats: ({row['old_uuid']}, {row['old_identifier']})")
    return parsed
