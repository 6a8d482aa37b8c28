"""CSV exchange files: the candidate links (headed) and fuzzy matches (headerless, appended)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkmend.schemas import CANDIDATES, FUZZY_MATCHES

# Standard CSV: quote only where needed, a quote inside a field is doubled, white space is kept.
_CSV = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# The headed file marks NULL as \N, so an empty handle reads back as '' rather than NULL.
_HEADED = {**_CSV, "header": "true", "nullValue": "\\N"}


def write_candidates(candidates: DataFrame, path: str) -> None:
    """Write candidate links as headed CSV part files at ``path``, in parallel at every size."""
    candidates.select("domain", "url", "producthandle").write.options(**_HEADED).csv(path)


def read_candidates(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CANDIDATES).options(**_HEADED, multiLine="true").csv(path)


def append_matches(matches: DataFrame, path: str) -> None:
    """Append headerless ``id,url`` lines; a NULL URL is an empty field. Earlier files are untouched."""
    matches.select("id", "url").write.mode("append").options(**_CSV).csv(path)


def read_matches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FUZZY_MATCHES).options(**_CSV, multiLine="true").csv(path)
