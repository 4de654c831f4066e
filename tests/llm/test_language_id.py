"""Language identification: explicit vectors, odd rows, and held-out accuracy."""

import os
import zlib

import numpy as np
import pyarrow as pa

from vitrine.llm.language_id import identify_languages, language_id, learn_profiles, letter_runs, run_vectors


def explicit_vector(text):
    runs, _ = letter_runs(pa.array([text]))
    return run_vectors(runs).astype(float).sum(0)


def test_cosines_equal_explicit_vectors(spark):
    rows = [(1, "Der schnelle braune Fuchs springt", "de"), (2, "the quick brown fox jumps", "en"), (3, "über die Brücke", "de"),
            (4, "over the bridge", "en"), (5, None, "en"), (6, "12 !?", "de"), (7, "the fox", None), (8, "", None), (9, "ß", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string").selectExpr("*", "'x' score")
    profiles = learn_profiles(docs.repartition(3))
    want = {k: sum(explicit_vector(t) for _, t, lang in rows if lang == k and t) for k in ("de", "en")}
    for lang, profile in profiles.items():
        assert np.allclose(profile, want[lang] / np.linalg.norm(want[lang]))
    found = {r.doc_id: r for r in identify_languages(docs, profiles).collect()}
    for doc_id, text, _ in rows:
        if doc_id in (5, 6, 8):
            assert (found[doc_id].lang_pred, found[doc_id].score) == ("und", 0)
        else:
            cosines = {k: max(0, explicit_vector(text) @ p) for k, p in profiles.items()}
            best = max(cosines, key=cosines.get)
            assert found[doc_id].lang_pred == best
            assert abs(found[doc_id].score - cosines[best] / sum(cosines.values())) < 1e-4
    assert {r.lang_pred for r in identify_languages(docs, {}).collect()} == {"und"}
    assert learn_profiles(docs.limit(0)) == {} and identify_languages(docs.limit(0), profiles).collect() == []


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = language_id(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in found)
    held = [r.lang_pred == r.lang for r in found if r.held_out]
    assert sum(held) >= 0.97 * len(held)
