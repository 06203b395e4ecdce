"""Whole ads, section labels, and topics and words by month."""

import math

from textmill.operators import ads

RECORDS = "record_id bigint, ad_id bigint, section_pos int, record string"


def test_sections_of_one_type_stand_in_order(spark):
    # Made-up sections: a repeated delivery, unknown positions, equal texts and an ad without kept sections.
    rows = [(1, 7, 2, "Deux\tdescription"), (2, 7, 1, "Un\tdescription"), (2, 7, 1, "Un\tdescription"),
            (5, 7, None, "Fin\tdescription"), (4, 7, None, "Un\tdescription"), (6, 7, 3, "Bac\tprofil_recherche"),
            (8, 9, 1, "Texte\tsalaire"), (9, 10, None, "description")]
    got = {r.ad_id: tuple(r)[1:] for r in ads.assemble_ads(spark.createDataFrame(rows, RECORDS)).collect()}
    assert got == {7: (None, "un deux un fin", "bac", 5), 10: (None, "description", None, 1)}


def test_equal_and_empty_texts_get_equal_sections(spark):
    known = spark.createDataFrame([("nous sommes un groupe", "societe descriptif"), ("vous avez un bac", "profil recherche"),
                                   ("vous avez un permis", "profil recherche"), (None, "description"), ("x", None)],
                                  "text string, label string")
    texts = spark.createDataFrame([(1, "Vous avez 3 bac"), (2, "vous avez bac"), (3, ""), (4, None), (5, "42 !")],
                                  "id int, text string")
    found = {r.id: r.predicted for r in ads.classify_sections(known, texts).collect()}
    assert found == {i: "profil recherche" for i in range(1, 6)}
    nothing = ads.classify_sections(known.limit(0), texts).collect()
    assert {r.predicted for r in nothing} == {ads.DEFAULT_SECTIONS[0]} and len(nothing) == 5
