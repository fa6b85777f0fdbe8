"""The whole corpus pipeline over small corpora.

All texts and labels are made up for the tests."""

import random

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def corpus(n):
    r = random.Random(23)
    word = lambda: "".join(r.choice("abcdefghij") for _ in range(r.randint(2, 8)))
    texts = [" ".join(word() for _ in range(30)) for _ in range(n)]
    rows = [(i, ("you stupid idiot, " * 5 if i % 7 == 0 else "") + t, "en", f"s{i % 2}") for i, t in enumerate(texts)]
    return rows + [(n + i, texts[3], "en", "s0") for i in range(5 * (n > 0))] + [(n + 5, None, None, None), (n + 6, "", "en", "s1")] * (n > 0)


@pytest.mark.parametrize(("size", "clashing"), [(120, ""), (0, ""), (120, ", score string, lines_removed int, component_id string")])
def test_pipeline(spark, tmp_path, size, clashing):
    rows = corpus(size)
    extra = ("kept", 5, "kept")[: clashing.count(",")]
    docs = spark.createDataFrame([(*row, len(row[1] or ""), *extra) for row in rows], SCHEMA + clashing)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, int(i % 7 == 0)) for i in range(size)], "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    got = {x.doc_id: x for x in out.collect()}
    assert set(docs.columns) <= set(out.columns)
    if not size:
        assert not got
        return
    assert len(got) > 0.3 * size
    copies = {3, *range(size, size + 5)}
    # a copy loses its repeated lines; of the texts that are then empty, one stays
    assert sum(bool(got[i].text) for i in copies & set(got)) <= 1
    assert not any(i % 7 == 0 for i in got if i < size)
    texts = {row[0]: row[1] for row in rows}
    assert all((x.text or "") == (texts[i] or "") for i, x in got.items() if i not in copies)
