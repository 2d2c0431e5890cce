"""The whole pipeline on small rows."""

import corpus_pipeline
from made_texts import prose

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long"
#: Common words, so that the invented prose passes for English.
FILLER = "the of and to in is that it was for".split()


def _clean(seed, words=150):
    return " ".join(word if k % 3 else FILLER[k % len(FILLER)] for k, word in enumerate(prose(seed, words).split()))


def _run(spark, folder, rows, benchmark):
    documents = [(i, text, "web", "en", len(text or "")) for i, text in rows]
    spark.createDataFrame(documents, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_every_stage_takes_effect(spark, tmp_path):
    item = prose(999, 40)
    banner = "Subscribe to our weekly letter and save"
    rows = [(k, f"{_clean(k)}\n{banner}") for k in range(12)]
    rows += [(100, _clean(3)), (101, _clean(4).replace("the", "a", 1)), (102, f"{_clean(50)} {item} {_clean(51)}")]
    rows += [(200, None), (201, ""), (202, "too short"), (203, "# $ % & " * 40), (204, _clean(60, 20_000))]
    pieces = _run(spark, tmp_path, rows, [(1, item), (2, None)])
    assert {piece.doc_id for piece in pieces} == {*range(12), 204}
    assert len({piece.doc_tokens for piece in pieces if piece.doc_id == 0}) == 1
    for doc_id in {piece.doc_id for piece in pieces}:
        own = [piece for piece in pieces if piece.doc_id == doc_id]
        assert sum(piece.length for piece in own) == own[0].doc_tokens


def test_no_documents_give_no_sequences(spark, tmp_path):
    assert _run(spark, tmp_path, [], []) == []
