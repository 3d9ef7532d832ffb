"""Input format options that cannot be inferred from a folder's tables and are declared explicitly."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from shelfrank.sources import files

FORMAT_FILE = "format.json"
TEXT_IDS_SETTING = "spark.shelfrank.textIds"
SOURCE_ID_SETTING = "spark.shelfrank.sourceIdColumn"
ID_COLUMNS = ("user_id", "book_id")


@dataclass(frozen=True)
class InputFormat:
    """``text_ids`` lists the id columns read as strings from CSV files; the others are integers.

    ``source_id_column`` is the column in the book and tag tables that holds a book's id in the tag source.
    """

    text_ids: tuple[str, ...] = ()
    source_id_column: str = "source_book_id"

    def __post_init__(self):
        if not set(self.text_ids) <= set(ID_COLUMNS):
            raise ValueError(
                f"Only {' and '.join(ID_COLUMNS)} can be text ids, not {self.text_ids}"
            )

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "InputFormat":
        """Load the format from the folder's ``format.json``, falling back to the session settings."""
        if files.exists(spark, f"{data_dir}/{FORMAT_FILE}"):
            return cls(**files.read_json(spark, f"{data_dir}/{FORMAT_FILE}"))
        text_ids = spark.conf.get(TEXT_IDS_SETTING, "").replace(",", " ").split()
        return cls(
            tuple(text_ids), spark.conf.get(SOURCE_ID_SETTING, cls.source_id_column)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        files.create(spark, f"{folder}/{FORMAT_FILE}", json.dumps(asdict(self)))
