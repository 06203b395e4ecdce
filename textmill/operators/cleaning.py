"""Cleaning of raw ad sections: normalise, select sections, de-duplicate.

A raw record is ``text<TAB>label`` (sometimes more or fewer fields). The job
keeps records whose text is not blank and whose label is one of the accepted
sections, and writes the normalised record.

Normalisation never creates, removes or moves a TAB, so the fields of the
normalised record are the normalised raw fields. The keep tests therefore
look at the first and last raw field only (cut out with ``substring_index``,
no array is built), and the full normalisation runs once per kept row in the
projection (a filter on a normalised column would be pushed below the
projection and normalise every row twice). The blank test is one
early-exit pattern search instead of a rewrite of the whole text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.functions.text import normalize_text, tab_fields

# Section labels the cleaning job keeps, as they read after normalisation.
DEFAULT_SECTIONS = ("societe descriptif", "description", "profil recherche")


# A letter that survives normalisation: any letter not right after a
# backslash, or any letter other than n and t (a backslash followed by n or t
# is an escape that normalisation turns into a space).
_KEPT_LETTER = r"(?<!\\)\p{L}|[^\P{L}nt]"


def _trimmed(record: Column) -> Column:
    return F.rtrim(record, F.lit("\t"))


def _has_fields(record: Column) -> Column:
    """False only for a non-empty record made of TABs alone."""
    return (record == "") | (_trimmed(record) != "")


def _blank_text(record: Column) -> Column:
    """True when the first field normalises to '' or ' ' (no letter survives)."""
    first = F.substring_index(_trimmed(record), "\t", 1)
    return ~first.rlike(_KEPT_LETTER)


def _in_sections(record: Column, sections: Sequence[str]) -> Column:
    last = F.substring_index(_trimmed(record), "\t", -1)
    return normalize_text(last).isin(list(sections))


def normalize_records(records: DataFrame, record_col: str = "record",
                      id_col: str = "record_id") -> DataFrame:
    """``record_id, normalized`` for every input row, repeats included."""
    return records.select(F.col(id_col).alias("record_id"),
                          normalize_text(record_col).alias("normalized"))


def record_fields(records: DataFrame, record_col: str = "record",
                  id_col: str = "record_id") -> DataFrame:
    """Raw TAB fields of every record and their number."""
    f = tab_fields(record_col)
    return records.select(F.col(id_col).alias("record_id"),
                          F.size(f).cast("int").alias("n_fields"), f.alias("fields"))


def drop_blank_records(records: DataFrame, record_col: str = "record",
                       id_col: str = "record_id") -> DataFrame:
    """Normalised records whose first field is neither '' nor ' '."""
    r = F.col(record_col)
    return (records.where(_has_fields(r) & ~_blank_text(r))
                   .select(F.col(id_col).alias("record_id"),
                           normalize_text(record_col).alias("record")))


def filter_sections(records: DataFrame, sections: Sequence[str] = DEFAULT_SECTIONS,
                    record_col: str = "record", id_col: str = "record_id") -> DataFrame:
    """Normalised records whose last field is exactly one of ``sections``."""
    r = F.col(record_col)
    return (records.where(_has_fields(r) & _in_sections(r, sections))
                   .select(F.col(id_col).alias("record_id"),
                           normalize_text(record_col).alias("record")))


def clean_records(records: DataFrame, sections: Sequence[str] = DEFAULT_SECTIONS,
                  record_col: str = "record", id_col: str = "record_id",
                  extra_cols: Sequence[str] = ()) -> DataFrame:
    """The cleaning job: non-blank text and an accepted section label.

    One row per kept input row (no de-duplication): ``record_id, record``
    with ``record`` the whole normalised string, trailing TABs included, and
    ``extra_cols`` as they are.
    """
    r = F.col(record_col)
    keep = _has_fields(r) & ~_blank_text(r) & _in_sections(r, sections)
    return (records.where(keep)
                   .select(F.col(id_col).alias("record_id"),
                           normalize_text(record_col).alias("record"), *extra_cols))


def dedup_records(cleaned: DataFrame) -> DataFrame:
    """One row per distinct cleaned record with its smallest id and copy count.

    A hash aggregate on the record string: duplicates are combined map-side,
    so a record repeated in a third of all rows costs one row per task.
    """
    return (cleaned.groupBy("record")
                   .agg(F.min("record_id").alias("first_record_id"),
                        F.count(F.lit(1)).alias("copies")))


def cleaning_rejects(records: DataFrame, sections: Sequence[str] = DEFAULT_SECTIONS,
                     record_col: str = "record", id_col: str = "record_id") -> DataFrame:
    """Rows the cleaning job drops, raw, with the first failing test."""
    r = F.col(record_col)
    reason = (F.when(r.isNull() | ~_has_fields(r), F.lit("no_fields"))
               .when(_blank_text(r), F.lit("blank_text"))
               .when(~_in_sections(r, sections), F.lit("section")))
    return (records.select(F.col(id_col).alias("record_id"),
                           F.col(record_col).alias("record"), reason.alias("reason"))
                   .where(F.col("reason").isNotNull()))


def section_label_census(records: DataFrame, sections: Sequence[str] = DEFAULT_SECTIONS,
                         record_col: str = "record") -> DataFrame:
    """``raw_label, normalized_label, n_records, accepted`` per raw last field.

    Records with no field count under a null label. The aggregate is keyed by
    the short label, so it combines map-side into one row per label per task.
    """
    f = tab_fields(record_col)
    labels = records.select(F.when(F.size(f) >= 1, F.get(f, F.size(f) - 1)).alias("raw_label"))
    counts = labels.groupBy("raw_label").agg(F.count(F.lit(1)).alias("n_records"))
    normalized = normalize_text("raw_label")
    return counts.select("raw_label", normalized.alias("normalized_label"), "n_records",
                         F.coalesce(normalized.isin(list(sections)), F.lit(False)).alias("accepted"))
