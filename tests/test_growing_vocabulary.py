"""A vocabulary that grows batch by batch, on tokens made up for the test."""

import random
from collections import Counter
from datetime import date

from textmill.operators import growing_vocabulary as gv


def test_ids_stay_when_batches_are_added_or_run_again(spark, tmp_path):
    draw = random.Random(3)
    batches = {date(2026, 1, 5 + 7 * i): [(100 * i + j, draw.choices("abcdefghijklé", range(1, 14), k=6)) for j in range(12)]
               for i in range(3)}
    folder = str(tmp_path / "vocabulary")

    def add(batches, to=folder):
        rows = [(*row, day) for day, rows in batches.items() for row in rows]
        gv.add_batches(spark.createDataFrame(rows, "line_id bigint, tokens array<string>, batch date").repartition(2), to)

    stored = lambda: sorted(map(tuple, gv.vocabulary(spark, folder).collect()))
    corpus = lambda day: sorted(r.value for r in spark.read.text(f"{folder}/corpus/batch={day}").collect())

    seen, ids, added = Counter(), {}, {}
    for day, rows in batches.items():
        add({day: rows})
        seen.update(t for _, tokens in rows for t in set(tokens))
        for token in sorted((t for t in seen if seen[t] >= 5 and t not in ids), key=lambda t: (seen[t], t)):
            ids[token], added[token] = len(ids), day
        assert stored() == sorted((i, t, added[t], seen[t]) for t, i in ids.items())
        assert corpus(day) == sorted(f"{line}\t" + ";".join(str(ids[t]) for t in tokens if t in ids) for line, tokens in rows)

    first, before = next(iter(batches)), stored()
    lines = corpus(first)
    add({first: batches[first]})
    assert stored() == before and corpus(first) == lines
    add({date(2026, 3, 2): [(1, [])]})
    assert stored() == before
    # All batches at once give what they give one after another.
    add(batches, f"{folder}-2")
    assert sorted(map(tuple, gv.vocabulary(spark, f"{folder}-2").collect())) == before
