"""Tests that every corpus pipeline stage takes effect, including on edge-case rows."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from shelfwise.llm.queries import read_corpus_table
from shelfwise.scaling import materialize_as_table
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose
from tests.llm.test_token_files import get_tokenizer_path
from tests.shops import write_table

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, score string"
)


def write_corpus(directory, docs=(), labels=(), benchmark=()):
    get_tokenizer_path()
    rows = [
        (n, text, None, source, len(text or ""), "mine") for n, text, source in docs
    ]
    write_table(directory / "documents.parquet", rows, DOCUMENTS_SCHEMA)
    write_table(directory / "labels.parquet", labels, "doc_id long, quality int")
    write_table(directory / "benchmark.parquet", benchmark, "item_id long, text string")
    return str(directory)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return each stage's rows. IDs: 1xx low quality, 2xx duplicates, 300 contaminated, 4xx edge cases."""
    rng = random.Random(14)
    clean_texts = [
        generate_prose(rng, 20_000),
        *(generate_prose(rng, 900) for _ in range(59)),
    ]
    benchmark_text = generate_prose(rng, 30)
    texts = {
        **dict(enumerate(clean_texts)),
        # Synthetic, deliberately corrupted text.
        **{100 + n: generate_prose(rng, 900).replace(" ", "$$$ ") for n in range(20)},
        200: clean_texts[1],
        201: clean_texts[0] + " more",
        300: f"{generate_prose(rng, 400)} {benchmark_text} {generate_prose(rng, 400)}",
        **dict(enumerate(EDGE_CASE_TEXTS, 400)),
        None: generate_prose(rng, 900),
    }
    docs = [(n, text, ["a", "b", None][(n or 0) % 3]) for n, text in texts.items()]
    labels = [
        (n, int(n // 100 != 1))
        for n in [*range(40), *range(100, 115), *range(400, 406)]
    ]
    directory = tmp_path_factory.mktemp("corpus")
    data_dir = write_corpus(directory, [*docs, docs[2]], labels, [(1, benchmark_text)])
    df = read_corpus_table(spark, data_dir, "documents")
    stage_outputs = []
    input_dtypes = df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_dtypes
        df = materialize_as_table(stage(spark, df, data_dir))
        stage_outputs.append(df.collect())
    return stage_outputs


def test_each_filter_removes_only_expected_documents(outputs):
    quality_filtered, deduplicated, decontaminated = (
        Counter(row.doc_id for row in rows) for rows in outputs[:3]
    )
    assert quality_filtered == Counter(
        [*range(60), 2, 200, 201, 300, *range(400, 406), None]
    )
    assert quality_filtered - deduplicated == Counter([2, 200, 201, 401, 402])
    assert deduplicated - decontaminated == Counter([300])


def test_mix_matches_target_proportions_and_is_fully_encoded(outputs):
    *_, decontaminated, mixed, encoded = outputs
    word_counts = Counter()
    for row in mixed:
        assert row.n_chars == len(row.text) and row.score == "mine"
        word_counts[row.source] += len(row.text.encode().split())
    words_per_share = (
        sum(len((row.text or "").encode().split()) for row in decontaminated) / 8
    )
    assert word_counts == pytest.approx(
        {"a": 5 * words_per_share, "b": 2 * words_per_share, None: words_per_share},
        abs=0.5,
    )
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    end_offsets = sorted(row.start + row.n_tokens for row in encoded)
    assert sorted(row.start for row in encoded) == [0, *end_offsets[:-1]]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
