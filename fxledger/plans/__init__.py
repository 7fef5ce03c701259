"""End-to-end jobs.  Each takes the Spark session and the folder holding the
input tables (one ``<name>.parquet`` dataset per table), plus job parameters,
and returns the job's result as a DataFrame.  Jobs that publish files write
them to the given output folder, or to a fresh folder under the session's
``spark.checkpoint.dir`` when none is given, and return what they wrote."""

from pathlib import Path


def reference_sql(name: str) -> str:
    """Text of the DuckDB query ``<name>.sql`` kept beside the jobs.  Each states,
    independently of the Spark code, what a job returns over the input tables
    registered as views under their own names; the test suite compares both."""
    text = Path(__file__).with_name(f"{name}.sql").read_text()
    # Shared CTEs (reply routing, statement parsing) are kept once, in _<part>.sql
    # files, and written into a statement where it says {{<part>}}.
    for part in ("routed_replies", "statement", "converted_legs", "rule_checks"):
        marker = "{{" + part + "}}"
        if marker in text:
            text = text.replace(marker, Path(__file__).with_name(f"_{part}.sql").read_text().strip())
    return text
