"""Every corpus operator on tables with nulls, repeated rows, clashing column names, or no rows at all."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from paycast.llm import contamination, languages, licenses, near_duplicates, pages, pieces, quality, quotes, token_files, urls

# Names that the operators use for columns of their own.
CLASHING = ("row", "node", "gram", "at", "n_words", "kept", "component_id", "host", "path", "rule", "verdict", "lang_pred", "piece_ids",
            "spans", "items", "blocks", "bucket", "word", "bits", "shingles", "template", "start", "thread", "depth")
LONG = "a long made-up text of many words " * 20000
TEXTS = (None, "", " \n", "?!", "\x00　", "one two three four five six", "one two three four five six", LONG, LONG + "end")


@pytest.fixture(scope="module")
def tokenizers_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def odd_table(spark, schema, rows):
    """The rows, the first two once more and one of nulls, each with a value in every clashing column."""
    names = [part.split()[0] for part in schema.split(", ")]
    rows = [*rows, *rows[:2], (None,) * len(names)] if rows else []
    extra = [c for c in CLASHING if c not in names]
    return spark.createDataFrame([(*r, *extra) for r in rows], ", ".join([schema, *(f"`{c}` string" for c in extra)]))


@pytest.fixture(scope="module", params=["odd", "empty"])
def tables(request, spark):
    full = request.param == "odd"
    texts = TEXTS if full else ()
    docs = [(i, t, "en" if i % 2 else None, None, None) for i, t in enumerate(texts)]
    html = [(i, None if t is None else f"http://{i % 2}.org/{i}", None if t is None else f"<p>{t}<div>") for i, t in enumerate(texts)]
    return {
        "documents": odd_table(spark, "doc_id long, text string, lang string, source string, n_chars long", docs),
        "pages": odd_table(spark, "page_id long, url string, html string", html),
        "benchmark": odd_table(spark, "item_id long, text string", list(enumerate(texts))),
        "conversations": odd_table(spark, "conv_id long, turn long, role string, text string", [(1, i, None, t) for i, t in enumerate(texts)]),
    }


@pytest.mark.parametrize("table, operator", [
    ("documents", licenses.find_licenses),
    ("documents", lambda docs: languages.identify_languages(docs, languages.fit_languages(docs))),
    ("documents", near_duplicates.near_duplicate_groups),
    ("documents", quality.judge_quality),
    ("pages", urls.judge_urls),
    ("pages", pages.extract_text),
    ("conversations", quotes.reply_threads),
], ids=["licenses", "languages", "near_duplicates", "quality", "urls", "pages", "quotes"])
def test_one_result_for_each_row(tables, table, operator):
    assert len(operator(tables[table]).collect()) == tables[table].count()


def test_contamination_of_odd_rows(tables):
    found = contamination.find_passages(tables["documents"], tables["benchmark"]).collect()
    assert len(found) == tables["documents"].count()


def test_encodings_of_odd_rows(spark, tables, tokenizers_dir, tmp_path):
    docs, model = tables["documents"], os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    decoded = pieces.decode_pieces(pieces.encode_pieces(docs, model), model).select("text", "decoded").collect()
    assert len(decoded) == docs.count()
    folder = str(tmp_path / "ids")
    files = token_files.write_token_files(docs, os.path.join(tokenizers_dir, "byte_bpe_50k.json"), folder)
    assert token_files.read_token_files(spark, folder, files).count() == docs.count()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_rows(spark, tables, tokenizers_dir, tmp_path, name, stage):
    tables["benchmark"].write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = tables["documents"]
    left = stage(spark, docs, str(tmp_path))
    assert left.count() <= docs.count()
    assert left.columns[:len(docs.columns)] == docs.columns or name == "piece_encoding"


def test_unlabelled_documents_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 !", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [1]
