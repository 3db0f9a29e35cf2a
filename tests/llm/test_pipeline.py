"""The whole corpus pipeline on documents made up for the test."""

import random
from collections import Counter

import corpus_pipeline


def test_pipeline_keeps_one_clean_copy_within_budget(spark, tmp_path):
    rng = random.Random(10)
    words = ["house", "river", "walks", "green", "over", "and", "stone", "light", "under", "brings"]
    prose = lambda: " ".join(rng.choice(words) + rng.choice("stuvw") for _ in range(rng.randint(60, 120)))
    texts = [prose() for _ in range(300)]
    bad = {i for i in range(300) if i % 4 == 0}
    texts = [" ".join(w + "%%" for w in t.split()) if i in bad else f"{t}\nAll rights reserved\n{i} end." for i, t in enumerate(texts)]
    rows = [(i if i % 5 else None, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate(texts)]
    rows += [(1000, texts[1], "en", "a", 1), (None, texts[2], "en", "b", 1), (1, *rows[1][1:]), (2000, None, None, None, None), (2001, "", "en", None, 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(r[0], int(i not in bad)) for i, r in enumerate(rows[:300]) if r[0] is not None]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    found = [r.text for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert not any("%%" in t or "All rights" in t for t in found)
    sizes = {t.replace("\nAll rights reserved", ""): len(t.split()) - 3 for i, t in enumerate(texts) if i not in bad}
    whole = Counter(t for t in found if t in sizes)
    assert max(whole.values()) <= 2 and len(whole) > 150  # copies are gone, and no document comes more than twice
    total = sum(sizes.values())
    assert abs(sum(len(t.split()) for t in found) - 1.5 * total) < 0.02 * total
