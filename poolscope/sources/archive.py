"""Raw page archive: gzipped JSON Lines, one line per page, partitioned by day.

Each line has the form ``{"timestamp": "2025_03_09T14_05:00", "poll": {...}, "data": BODY}``. ``poll`` holds the
poll's ``id``, its exact end time and the page number, so the store can be rebuilt losslessly. Daily files
named ``archive_YYYY_MM_DD.jsonl.gz``, whose lines lack ``poll``, can also be read.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    substr,
)

from poolscope import files
from poolscope.functions.times import format_utc, utc_day
from poolscope.operators.json_documents import with_document
from poolscope.session import stage
from poolscope.sources.quarantine import Quarantine
from poolscope.sources.records import (
    quote_exponent_integers_sql,
    page_records_sql,
    page_total_sql,
)

# The line timestamp format, as a Spark datetime pattern and as a strict validation regex.
TIMESTAMP_FORMAT = "yyyy_MM_dd'T'HH_mm':00'"
_TIMESTAMP_REGEX = r"\A(?!0000)\d{4}_\d\d_\d\dT\d\d_\d\d:00\z"
# Extract the date from a daily file's name, or from a partition folder written by ``Archive``.
_DAY_FILE_REGEX = r"archive_(\d{4}_\d\d_\d\d)\.jsonl\.gz\z"
_DAY_PARTITION_REGEX = r"(?:\A|/)day=(\d{4}-\d\d-\d\d)/[^/]+\z"
_DATA_KEY = ', "data": '
_POLL_TYPE = "struct<id: bigint, ended_at: bigint, page: int>"
_INDEX_SCHEMA = "file string, snapshot_id bigint, page int, day date"


@dataclass(frozen=True)
class Archive:
    """An append-only archive stored in ``folder``. Assumes a single writer."""

    spark: SparkSession
    folder: str

    @property
    def quarantine(self) -> Quarantine:
        """The quarantine for pages that would produce invalid lines. The underscore hides it from archive scans."""
        return Quarantine(self.spark, f"{self.folder}/_quarantine")

    def append(self, pages: DataFrame) -> None:
        """Append a line for each distinct, readable page not yet archived. ``created_at`` is the poll time.

        This is idempotent: an interrupted write can be retried, and a poll that lands twice is archived once.
        """
        pages = pages.withColumn("day", utc_day("created_at"))
        if files.glob(self.spark, f"{self.folder}/day=*"):
            days = [row.day for row in pages.select("day").distinct().collect()]
            pages = pages.join(
                self._archived_pages(days), ["snapshot_id", "page"], "left_anti"
            )
        pages.select("day", _format_archive_line()).write.mode("append").partitionBy(
            "day"
        ).text(self.folder, compression="gzip")

    def lines(self, days: Sequence[datetime.date] | None = None) -> DataFrame:
        """Return ``file_name``, ``line_no`` and ``line`` for the given days (default: all).

        Gzip files are not splittable, so they are decompressed once and staged as Parquet, which lets parsing
        run in parallel.
        """
        staged_lines = stage(
            self.scan(days).withColumn("serial", monotonically_increasing_id()),
            "archive",
        )
        file_offsets = staged_lines.groupBy("file_name").agg(
            F.min("serial").alias("first")
        )
        return staged_lines.join(file_offsets, "file_name").selectExpr(
            "file_name", "serial - first + 1 AS line_no", "line"
        )

    def entries(self, days: Sequence[datetime.date] | None = None) -> DataFrame:
        """Return each archived line's ``day``, with its ``stamp`` and ``data`` as raw text."""
        data_start = f"instr(line, '{_DATA_KEY}') + {len(_DATA_KEY)}"
        return self.scan(days).select(
            extract_file_day("file_name").alias("day"),
            regexp_extract("line", r'\A\{"timestamp": "([^"]*)"', 1).alias("stamp"),
            expr(f"substring(left(line, length(line) - 1), {data_start}) AS data"),
        )

    def scan(self, days: Sequence[datetime.date] | None = None) -> DataFrame:
        """Read lines directly from the files, without staging or line numbers. Files outside ``days`` are pruned."""
        folders = [self.folder] if files.exists(self.spark, self.folder) else []
        raw_lines = self.spark.read.text(
            folders, recursiveFileLookup=True, pathGlobFilter="*.gz"
        )
        path = regexp_replace("_metadata.file_path", r"\A[^:/]+:(//[^/]*)?", "")
        relative_path = substr(
            path, lit(len(files.uri_path(self.spark, self.folder).rstrip("/")) + 2)
        )
        filtered_lines = filter_by_days(raw_lines, days, "_metadata.file_path")
        return filtered_lines.select(
            relative_path.alias("file_name"), col("value").alias("line")
        )

    def _archived_pages(self, days: Sequence[datetime.date]) -> DataFrame:
        """Update and return the index of archived page keys for ``days``. It avoids decompressing a file twice."""
        index_folder = files.make_folder(self.spark, f"{self.folder}/_index")

        def read_index() -> DataFrame:
            return (
                self.spark.read.schema(_INDEX_SCHEMA)
                .parquet(index_folder)
                .where(col("day").isin(list(days)))
            )

        partition_paths = [f"{self.folder}/day={day}" for day in days]
        reader = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.gz")
        archive_files = reader.load(
            [path for path in partition_paths if files.exists(self.spark, path)]
        )
        file_names = archive_files.selectExpr(
            "path", "substring_index(path, '/', -2) AS file"
        )
        # Only files from each day's latest write are still unindexed.
        if unindexed_paths := [
            row.path
            for row in file_names.join(read_index(), "file", "left_anti").collect()
        ]:
            # A single task reads each file, so its keys are indexed atomically.
            lines = self.spark.read.text(unindexed_paths).selectExpr(
                "substring_index(_metadata.file_path, '/', -2) AS file",
                f"from_json(substring_index(value, '{_DATA_KEY}', 1) || '}}', 'poll {_POLL_TYPE}').poll AS poll",
            )
            keys = lines.selectExpr(
                "file", "poll.id AS snapshot_id", "poll.page"
            ).withColumn("day", extract_file_day("file"))
            files.write_parquet(keys, index_folder, ["day"], append=True)
        return read_index()


def extract_file_day(path_col: str) -> Column:
    """Extract the date from an archive file's path, or null if the path has none."""
    file_date_sql = (
        f"replace(regexp_extract({path_col}, r'{_DAY_FILE_REGEX}'), '_', '-')"
    )
    partition_date_sql = f"regexp_extract({path_col}, r'{_DAY_PARTITION_REGEX}')"
    return expr(
        f"coalesce(try_cast({file_date_sql} AS date), try_cast({partition_date_sql} AS date))"
    )


def filter_by_days(
    lines: DataFrame, days: Sequence[datetime.date] | None, path_col: str = "file_name"
) -> DataFrame:
    """Return the lines whose file date is in ``days``, or all lines if ``days`` is None."""
    return (
        lines
        if days is None
        else lines.where(extract_file_day(path_col).isin(list(days)))
    )


def with_envelope(lines: DataFrame, json_sql: str = "line") -> DataFrame:
    """Add each line's parsed ``document`` and ``archived_at`` (null if the timestamp fails strict validation)."""
    raw_timestamp_sql = "try_variant_get(document, '$.timestamp', 'string')"
    spans = ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2))
    parts_sql = ", ".join(
        f"try_cast(substring({raw_timestamp_sql}, {start}, {length}) AS int)"
        for start, length in spans
    )
    timestamp_sql = f"if({raw_timestamp_sql} RLIKE r'{_TIMESTAMP_REGEX}', try_make_timestamp({parts_sql}, 0, 'UTC'), NULL)"
    return with_document(lines, json_sql).selectExpr(
        "*", f"{timestamp_sql} AS archived_at"
    )


def parse_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``is_readable`` and, for readable lines, ``archived_at``, ``poll``, typed ``records`` and ``total``."""
    parsed = with_envelope(
        lines, quote_exponent_integers_sql("line", columns)
    ).selectExpr(
        "* EXCEPT (document)",
        f"try_variant_get(document, '$.poll', '{_POLL_TYPE}') AS poll",
        f"{page_records_sql('document', '$.data', columns)} AS records",
        f"{page_total_sql('document', '$.data')} AS total",
    )
    return parsed.selectExpr(
        "*", "archived_at IS NOT NULL AND records IS NOT NULL AS is_readable"
    ).selectExpr(
        *lines.columns,
        "is_readable",
        *(
            f"if(is_readable, {name}, NULL) AS {name}"
            for name in ("archived_at", "poll", "records", "total")
        ),
    )


def _format_archive_line() -> Column:
    """Serialize a page as one line. Line breaks in valid JSON are only whitespace, so stripping them is safe."""
    return concat(
        lit('{"timestamp": "'),
        format_utc("created_at", TIMESTAMP_FORMAT),
        lit('", "poll": '),
        expr(
            "to_json(struct(snapshot_id AS id, unix_seconds(created_at) AS ended_at, page))"
        ),
        lit(_DATA_KEY),
        expr(r"replace(replace(body, '\r', ''), '\n', '')"),
        lit("}"),
    ).alias("line")
