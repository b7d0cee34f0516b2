"""Streaming jobs for participant data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.operators.responses import (
    OK,
    decode_responses,
    explode_records,
    flat_records,
)
from panelworks.operators.snapshots import newest_records
from panelworks.schemas import PARTICIPANT_VALUE_COLUMNS
from panelworks.sources.parquet import ParquetTable
from panelworks.streaming.base import StreamJob
from panelworks.streaming.changelog import UpsertTable


class ResponseIngest(StreamJob):
    """Appends records from valid API responses to the participants table and quarantines all other responses."""

    def __init__(self, spark: SparkSession, folder: str, max_folders: int = 32):
        super().__init__(spark, folder)
        self.max_folders = max_folders
        self.participants = ParquetTable(spark, f"{folder}/participants")
        self.quarantine = ParquetTable(spark, f"{folder}/quarantine")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return decode_responses(stream_df).select(
            "response_id",
            "pull_date",
            "page",
            "http_status",
            "verdict",
            F.when(F.col("verdict") != OK, F.col("body")).alias("body"),
            flat_records().alias("records"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        decoded_df = batch_df.persist()
        try:
            records_df = explode_records(decoded_df).selectExpr(
                "response_id", "item_no", "pull_date AS import_date", "record.*"
            )
            self.participants.append(records_df, batch_id)
            self.quarantine.append(
                decoded_df.filter(F.col("verdict") != OK).drop("records"), batch_id
            )
        finally:
            decoded_df.unpersist()
        for table in (self.participants, self.quarantine):
            table.compact(self.max_folders)

    def result(self) -> DataFrame:
        return self.participants.read()


class ParticipantState(StreamJob):
    """Maintains the latest record for each participant. Older records that arrive late are ignored."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.participants = UpsertTable(spark, f"{folder}/participants", ["id"])

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return newest_records(stream_df, *PARTICIPANT_VALUE_COLUMNS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.participants.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.participants.read()
