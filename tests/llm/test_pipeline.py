"""End-to-end tests of the five pipeline stages on a small corpus with a test case for each stage."""

import random
import string

import pytest

import corpus_pipeline
from playa.llm.language import CHANCE_SCORE, identify_language, learn_profiles
from playa.scratch import materialize
from tests.llm.prose import DOCUMENT_SCHEMA, generate_text, replace_random_words

BOILERPLATE_LINE = "this made-up notice stands on many pages"
BENCHMARK_ITEM = generate_text("item", 30)
# Column names that collide with the operators' own output columns.
CONFLICTING_COLUMNS = ("score", "lang_pred", "n_dropped", "kept", "others")


@pytest.fixture
def write_corpus(frame, tmp_path):
    def write(rows):
        docs_df = frame(
            [(*row, row[1] and len(row[1]) or 0) for row in rows], DOCUMENT_SCHEMA
        )
        docs_df.selectExpr(
            "*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS)
        ).write.parquet(f"{tmp_path}/documents.parquet")
        frame([(0, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write


def test_each_stage_removes_only_expected_documents(spark, write_corpus):
    texts = {
        1: f"{generate_text(1, 200)}\n{BOILERPLATE_LINE}",
        2: generate_text(2, 100_000),
        3: generate_text(3, 80),
        10: None,
        11: "12345",
        20: BOILERPLATE_LINE,
        30: replace_random_words(generate_text(1, 200), 1, 2),
        40: f"{generate_text(4, 90)} {replace_random_words(BENCHMARK_ITEM, 1, 3)}",
        99: f"{BOILERPLATE_LINE}\n{generate_text(5, 60)}",
    }
    rows = [(doc_id, text, "north", "src1") for doc_id, text in texts.items()]
    corpus_dir = write_corpus([*rows, rows[2], (4, generate_text(6, 50), None, None)])
    docs_df, removed_ids = spark.read.parquet(f"{corpus_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_df.dtypes
        removed_ids.append(
            sorted(
                row.doc_id
                for row in input_df.select("doc_id")
                .exceptAll(docs_df.select("doc_id"))
                .collect()
            )
        )
    assert removed_ids == [[10, 11], [20], [3, 30], [40]]

    retained = {row.doc_id: row for row in docs_df.collect()}
    assert (retained[1].text, retained[1].n_chars, retained[99].text) == (
        generate_text(1, 200),
        len(generate_text(1, 200)),
        texts[99],
    )
    assert retained[4].lang == "north" and {
        retained[4][name] for name in CONFLICTING_COLUMNS
    } == {"mine"}
    sampled_rows = (
        corpus_pipeline.mix_sources(spark, docs_df, corpus_dir)
        .select("tokens_taken")
        .collect()
    )
    assert sum(row.tokens_taken for row in sampled_rows) == sum(
        len(row.text.split()) for row in retained.values()
    )


def test_pipeline_handles_empty_corpus(spark, write_corpus):
    assert corpus_pipeline.run(spark, write_corpus([])).isEmpty()


def test_removes_benchmark_leaks_after_line_deduplication(spark, frame, tmp_path):
    lines = [
        generate_text(f"line {i}", word_count)
        for i, word_count in enumerate((13, 20, 20, 6))
    ]
    item = "\n".join(lines)
    frame([(0, item)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    texts = [
        *(
            f"{generate_text(seed, 40)} {item} {generate_text(-seed, 40)}"
            for seed in (1, 2, 3)
        ),
        generate_text("clean", 80),
    ]
    docs_df = frame(
        [
            (doc_id, text, "north", "src1", len(text))
            for doc_id, text in enumerate(texts)
        ],
        DOCUMENT_SCHEMA,
    )
    deduplicated_df = materialize(
        corpus_pipeline.remove_repeated_lines(spark, docs_df, str(tmp_path))
    )
    assert sorted(
        row.doc_id
        for row in deduplicated_df.collect()
        if lines[0] in row.text and lines[1] not in row.text
    ) == [0, 1]
    assert [
        row.doc_id
        for row in corpus_pipeline.remove_benchmark_leaks(
            spark, deduplicated_df, str(tmp_path)
        ).collect()
    ] == [3]


def test_drops_unknown_languages_in_known_script(spark, frame):
    # Synthetic test data: a short Italian sentence and random letters.
    italian = "la mattina mia sorella si mise a camminare tra i prati, ma tornata a casa rimase tutta la sera sola"
    noise = "".join(
        random.Random(1).choices(string.ascii_lowercase + " " * 5, k=15_000)
    )
    labelled_samples = [
        (generate_text(n, word_count, lang), lang)
        for lang in ("north", "south")
        for word_count in (8, 300)
        for n in range(9)
    ]
    known_samples = [
        *labelled_samples,
        ("ru " * 300, "north"),
        *((generate_text("new", word_count), None) for word_count in (3, 40, 5000)),
    ]
    rows = [*enumerate(known_samples), (-1, (italian, None)), (-2, (noise, None))]
    docs_df = frame(
        [(doc_id, text, lang, "src1", len(text)) for doc_id, (text, lang) in rows],
        DOCUMENT_SCHEMA,
    )
    assert all(
        row.score > CHANCE_SCORE
        for row in identify_language(docs_df, learn_profiles(docs_df)).collect()
    )
    retained = corpus_pipeline.keep_known_languages(spark, docs_df, "").collect()
    assert {row.doc_id: row.lang for row in retained} == {
        n: lang or "north" for n, (_, lang) in enumerate(known_samples)
    }
