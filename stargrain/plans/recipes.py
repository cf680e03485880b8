"""Table-level jobs over a folder of source tables: ID checks, de-duplication, word count.

- ``id_register`` (card_row_id, customer_number, idcard): resident ID numbers as keyed in.
- ``contact_list`` (id, name, address): contact rows with repeats to remove.
- ``note_lines`` (line_id, line): free-text lines to count words in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stargrain.operators import dedup, quality, words
from stargrain.session import new_work_dir
from stargrain.sources.files import read_table
from stargrain.sources.tables import create_table_as

# --- ID numbers -------------------------------------------------------------------------


def invalid_id_format(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised ID numbers of the wrong length or with an unknown province prefix."""
    return quality.invalid_id_format(read_table(spark, folder, "id_register"), "idcard",
                                     "card_row_id")


def invalid_id_birth_date(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed ID numbers whose characters 7-14 are not a real calendar date."""
    return quality.invalid_id_birth_date(read_table(spark, folder, "id_register"), "idcard",
                                         "card_row_id")


def invalid_id_checksum(spark: SparkSession, folder: str) -> DataFrame:
    """ID numbers passing format and date checks with a wrong check character or a
    non-digit."""
    return quality.invalid_id_checksum(read_table(spark, folder, "id_register"), "idcard",
                                       "card_row_id")


def id_card_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every register row with its normalised number and the first check it fails."""
    reg = read_table(spark, folder, "id_register")
    return quality.id_audit(reg, "idcard", ["card_row_id", "customer_number"]).select(
        "card_row_id", "customer_number", "idcard", "failure"
    )


def id_shared_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Valid normalised ID numbers registered to more than one holder."""
    return quality.shared_ids(read_table(spark, folder, "id_register"), "idcard",
                              "customer_number")


# --- de-duplication ---------------------------------------------------------------------


def dedup_min_id_row(spark: SparkSession, folder: str) -> DataFrame:
    """Whole contact rows holding the lowest id of their (name, address) group."""
    contacts = read_table(spark, folder, "contact_list")
    return dedup.rows_with_group_min_id(contacts, ["name", "address"], "id").select(
        "id", "name", "address"
    )


def dedup_group_min(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (name, address) group with its lowest id; NULLs form groups."""
    contacts = read_table(spark, folder, "contact_list")
    return dedup.group_min_id(contacts, ["name", "address"], "id")


def dedup_first_row(spark: SparkSession, folder: str) -> DataFrame:
    """The first contact row by id of each (name, address) group; NULLs form groups."""
    contacts = read_table(spark, folder, "contact_list")
    return dedup.first_row_per_group(contacts, ["name", "address"], "id",
                                     ["id", "name", "address"])


# --- word count -------------------------------------------------------------------------


def word_count_lateral(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of the note lines, saved as a new catalogue table and read back."""
    lines = read_table(spark, folder, "note_lines")
    counts = words.word_counts_lateral(lines, "line")
    work = new_work_dir(spark, "word_count_lateral")
    return create_table_as(counts, "note_word_counts", f"{work}/note_word_counts")


def word_count_select(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of the note lines as a query result; nothing is written."""
    return words.word_counts(read_table(spark, folder, "note_lines"), "line")
