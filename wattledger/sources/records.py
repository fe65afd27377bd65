"""Parsed CSV records with source metadata and rejection reasons."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.errors import DataQualityError
from wattledger.functions.measures import total
from wattledger.scratch import materialize

FILE_PATH = "_file_path"
UPLOADED_AT = "_uploaded_at"
LINE_ID = "_line_id"
LINE_TEXT = "_line_text"
REASON = "_reason"

_METADATA_COLUMNS = (FILE_PATH, UPLOADED_AT, LINE_ID, LINE_TEXT, REASON)


class ParseResult(NamedTuple):
    """The fields of the accepted records, and the rejected records to quarantine."""

    accepted: DataFrame
    rejected: DataFrame


@dataclass(frozen=True)
class Records:
    """One row per record, with its parsed fields and the metadata columns defined above."""

    table: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """The records that were not rejected, without their metadata columns."""
        return self.table.where(F.col(REASON).isNull()).drop(*_METADATA_COLUMNS)

    @property
    def rejected(self) -> DataFrame:
        """The ``file_path``, ``line_id``, ``line_text`` and ``reason`` of each rejected record."""
        output_cols = (FILE_PATH, LINE_ID, LINE_TEXT, REASON)
        rejected_df = self.table.where(F.col(REASON).isNotNull())
        return rejected_df.select(
            *(F.col(name).alias(name.removeprefix("_")) for name in output_cols)
        )

    def with_columns(self, columns: Mapping[str, Column]) -> "Records":
        """Add or replace fields. The expressions may reference the metadata columns."""
        return Records(self.table.withColumns(dict(columns)))

    def select(self, columns: Mapping[str, Column]) -> "Records":
        """Select the given fields, keeping the metadata columns."""
        fields = (value.alias(name) for name, value in columns.items())
        return Records(self.table.select(*fields, *_METADATA_COLUMNS))

    def reject(self, condition: Column, reason: str) -> "Records":
        """Mark records that match a condition as rejected. An existing reason takes precedence."""
        return self.with_columns(
            {REASON: F.coalesce(REASON, F.when(condition, reason))}
        )

    def require_clean(self) -> None:
        """Raise ``DataQualityError`` if any record is rejected."""
        if bad_record := self.rejected.first():
            raise DataQualityError(
                f"{bad_record.file_path}, line {bad_record.line_id}: {bad_record.reason}"
            )

    def parse(self) -> ParseResult:
        """Read the files eagerly and materialize the result for reuse."""
        text_if_rejected = F.when(F.col(REASON).isNotNull(), F.col(LINE_TEXT))
        records = Records(
            materialize(self.table.withColumn(LINE_TEXT, text_if_rejected))
        )
        return ParseResult(records.accepted, records.rejected)

    def tally(self) -> tuple[int, DataFrame]:
        """Read the files eagerly, keeping only the accepted count and the rejected records."""
        rejection = F.when(
            F.col(REASON).isNotNull(), F.struct(*_METADATA_COLUMNS)
        ).alias("rejection")
        counts = materialize(self.table.groupBy(rejection).count())
        n_accepted = counts.where(F.isnull("rejection")).agg(total("count")).first()[0]
        return n_accepted, Records(counts.select("rejection.*")).rejected
