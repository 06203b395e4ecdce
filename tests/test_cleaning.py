import pytest
from helpers import assert_same, duck

from textmill.operators import cleaning
from textmill.plans import cleaning_jobs as cj

# Made-up raw ad sections covering the cleaning rules (TAB = \t).
RECORDS = [
    (1, "Chef de projet (H/F), 35h\tdescription", "chef de projet h f h\tdescription", True),
    (2, "\\nL’équipe\\tR&D\tsociete_descriptif", " l équipe r d\tsociete descriptif", True),
    (3, "Bac+5\nrequis.\tPROFIL_RECHERCHE", "bac requis \tprofil recherche", True),
    (4, "12345\tdescription", " \tdescription", False),
    (5, "\tdescription", "\tdescription", False),
    (6, "Texte\tSociété descriptif", "texte\tsociété descriptif", False),
    (7, "Texte\tdescription\n", "texte\tdescription ", False),
    (8, "description", "description", True),
    (9, "Texte\tdescription\t", "texte\tdescription\t", True),
    (10, "Titre\tTexte\tdescription", "titre\ttexte\tdescription", True),
    (11, "\t\t", "\t\t", False),
    (12, "C:\\\tdescription", "c \tdescription", True),
    (13, "athisistabb\tdescription", "athisistabb\tdescription", True),
    (14, "", "", False),
    (15, "  \tdescription", " \tdescription", False),
    (16, "a  b\tdescription.", "a b\tdescription ", False),
]


@pytest.fixture(scope="module")
def records(spark):
    return spark.createDataFrame([(i, r) for i, r, _, _ in RECORDS], "record_id bigint, record string")


def test_normalize_examples(records):
    got = dict(cleaning.normalize_records(records).collect())
    for i, _, normalized, _ in RECORDS:
        assert got[i] == normalized, i


def test_normalize_is_idempotent(spark, records):
    once = cleaning.normalize_records(records).withColumnRenamed("normalized", "record")
    twice = dict(cleaning.normalize_records(once).collect())
    assert twice == dict(once.collect())


def test_clean_keeps_expected_rows(records):
    kept = {r.record_id: r.record for r in cleaning.clean_records(records).collect()}
    assert set(kept) == {i for i, _, _, keep in RECORDS if keep}
    for i, _, normalized, keep in RECORDS:
        if keep:
            assert kept[i] == normalized


def test_rejects_partition_the_input(records):
    kept = {r.record_id for r in cleaning.clean_records(records).collect()}
    rejects = {r.record_id: r.reason for r in cleaning.cleaning_rejects(records).collect()}
    assert kept.isdisjoint(rejects) and kept | set(rejects) == {r[0] for r in RECORDS}
    assert rejects[11] == "no_fields"
    assert rejects[4] == "blank_text" and rejects[5] == "blank_text" and rejects[14] == "blank_text"
    assert rejects[6] == "section" and rejects[7] == "section" and rejects[16] == "section"


def test_dedup_counts_copies(spark):
    row = "Chef de projet (H/F), 35h\tdescription"
    df = spark.createDataFrame([(5, row), (3, row), (9, "Autre\tdescription")], "record_id bigint, record string")
    got = {r.record: (r.first_record_id, r.copies) for r in cleaning.dedup_records(cleaning.clean_records(df)).collect()}
    assert got == {"chef de projet h f h\tdescription": (3, 2), "autre\tdescription": (9, 1)}


def test_sections_are_a_parameter(records):
    kept = {r.record_id for r in cleaning.filter_sections(records, ["societe descriptif"]).collect()}
    assert kept == {2}


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("name", ["clean_ad_records", "clean_ad_records_dedup", "normalize_records",
                                  "drop_blank_records", "filter_sections", "cleaning_rejects",
                                  "raw_record_fields", "export_cleaned_text"])
def test_matches_duckdb(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(cj, name)(spark, data_dir), duck(data_dir), getattr(cj, name.upper() + "_SQL"))


def test_capitals_are_lowered_one_by_one(spark):
    # Made-up records with letters whose lower case depends on context or length.
    rows = [(1, "ΟΔΟΣ 1\tDESCRİPTİON"), (2, "İstanbul\tdescription")]
    df = spark.createDataFrame(rows, "record_id bigint, record string")
    once = cleaning.clean_records(df)
    assert {r.record_id: r.record for r in once.collect()} == {1: "οδοσ \tdescription", 2: "istanbul\tdescription"}
    assert sorted(r.record for r in cleaning.clean_records(once).collect()) == sorted(
        r.record for r in once.collect())


def test_delimited_text_cleans_to_the_same_records(spark, sf_small):
    got = cj.clean_delimited_text(spark, sf_small, min_partitions=3)
    want = cj.clean_ad_records(spark, sf_small).select("record")
    assert sorted(r.record for r in got.collect()) == sorted(r.record for r in want.collect())
