"""Ingest encounter CSV files as they arrive, with exactly-once semantics."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame

from wardbook.functions import rates
from wardbook.models.staging import RAW_ENCOUNTERS
from wardbook.plans.load import REJECTED_LINES, check_headers
from wardbook.sources import encounter_csv, text_lines
from wardbook.storage import files
from wardbook.storage.warehouse import Relation, Warehouse
from wardbook.streaming.job import ForeachBatchJob

LOAD_LEDGER = Relation(
    "quality",
    "load_ledger",
    "What became of the lines of each file that a stream has loaded.",
)


class CsvIngest(ForeachBatchJob):
    """Appends to the warehouse's raw and rejected-lines tables, and records per-file counts in the load ledger.

    The source is :func:`wardbook.sources.text_lines.stream_text`, and ``folder`` holds only the checkpoint. Each
    batch writes its ledger rows last, so every line counted in the ledger has been fully loaded.
    """

    default_settings = text_lines.EVEN_SPLIT_SETTINGS
    result_columns = encounter_csv.LEDGER_SCHEMA

    def __init__(self, warehouse: Warehouse, folder: str):
        super().__init__(warehouse.spark, folder)
        self.warehouse = warehouse

    def transform(self, source_df: DataFrame) -> DataFrame:
        return source_df

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            files.read_text(self.spark, f"{self.folder}/checkpoint/metadata")
        )["id"]
        idempotency_key = f"{query_id}.{batch_id}"
        lines_df = text_lines.number_lines(batch_df)
        check_headers(lines_df)
        validated_df = encounter_csv.validate_lines(lines_df)
        loaded_df = self.warehouse.append(
            RAW_ENCOUNTERS,
            encounter_csv.parse_valid_rows(validated_df),
            idempotency_key,
        )
        self.warehouse.append(
            REJECTED_LINES,
            encounter_csv.get_rejected_lines(validated_df),
            idempotency_key,
        )
        self.warehouse.append(
            LOAD_LEDGER,
            encounter_csv.build_file_ledger(lines_df, loaded_df),
            idempotency_key,
        )

    def stored_result(self) -> DataFrame:
        # The parts of a file may arrive in different batches, so sum the counts per file.
        ledger_df = self.warehouse.read(LOAD_LEDGER)
        return ledger_df.groupBy("file_name").agg(
            *rates.sum_columns(*ledger_df.columns[1:])
        )
