"""Test that passage deduplication keeps first occurrences and reports original-text offsets."""

import re
from random import Random

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    create_documents_df,
    generate_text,
)
from valuesift.llm import jobs
from valuesift.llm.documents import read_table
from valuesift.llm.repeats import PassageSplitter, deduplicate_passages


def collect_texts(df) -> list:
    return [row.text for row in sorted(df.collect())]


def test_line_deduplication_matches_sequential_scan_of_sorted_corpus(spark):
    rng = Random(0)
    formatters = [str, str.upper, lambda line: f" {line.replace(' ', ',  ')}!"]
    texts = [
        "".join(
            rng.choice(formatters)(generate_text(rng.randrange(90), 4)) + "\n"
            for _ in range(6)
        )
        for _ in range(40)
    ]
    seen, expected = set(), []
    for text in texts:
        expected.append("")
        for line in text.splitlines(keepends=True):
            words = tuple(re.findall(r"\w+", line.lower()))
            expected[-1] += "" if words in seen else line
            seen.add(words)
    docs = create_documents_df(spark, texts).repartition(5)
    assert (
        collect_texts(deduplicate_passages(docs, PassageSplitter("line", min_chars=1)))
        == expected
    )


def test_removes_inline_passage_with_short_sentences_and_keeps_incidental_repeats(
    spark,
):
    first, second, *unique = (generate_text(seed, 12) for seed in range(8))
    passage = f"Yes. {first} No. {second} Indeed."
    texts = [
        f"{unique[0]} {passage}",
        f"{unique[1]} {passage}\n{unique[2]}",
        f"Yes.\n{unique[3]} No. {unique[4]}",
        f"{unique[5]}\n{unique[5]}\n{unique[5].upper()}",
    ]
    assert collect_texts(deduplicate_passages(create_documents_df(spark, texts))) == [
        texts[0],
        f"{unique[1]} \n{unique[2]}",
        texts[2],
        f"{unique[5]}\n",
    ]


def test_paragraph_mode_removes_only_whole_paragraphs(spark):
    a, b, c = (generate_text(seed, 12) for seed in range(3))
    docs = create_documents_df(spark, [f"{a}\n{b}", f"🙂 {a}\n{c}\n \n{a} {b}\n\n{c}"])
    row = collect_by_id(deduplicate_passages(docs, PassageSplitter("paragraph")))[1]
    start = len(f"🙂 {a}\n{c}\n \n")
    assert row.text == f"🙂 {a}\n{c}\n \n{c}"
    assert row.removed == [(start, start + len(f"{a} {b}\n\n"))]


def test_removed_spans_reproduce_sample_output_and_preserve_vocabulary(
    spark, sample_dir
):
    before = collect_by_id(read_table(spark, sample_dir, "documents"))
    after = collect_by_id(jobs.texts_without_repeats(spark, sample_dir))
    for doc_id, row in before.items():
        text = row.text
        for start, end in reversed(after[doc_id].removed):
            text = text[:start] + text[end:]
        assert after[doc_id].text == text
        assert after[doc_id].removed_chars == len(row.text) - len(text)

    def build_vocabulary(rows: dict) -> set:
        return set(
            re.findall(r"\w+", " ".join(row.text for row in rows.values()).casefold())
        )

    long_texts = [row.text for row in after.values() if len(row.text) > 100]
    assert build_vocabulary(before) == build_vocabulary(after) and len(
        set(long_texts)
    ) == len(long_texts)


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    rows = deduplicate_passages(odd_docs).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) - 1
    assert {row[:2] for row in rows} == {row[:2] for row in EDGE_CASE_ROWS}
    line = generate_text(1, 12)
    tie_break_df = deduplicate_passages(
        create_documents_df(spark, [(None, line), (7, line + "\n"), (7, line + " ")])
    )
    assert [row.doc_id for row in tie_break_df.collect() if row.text] == [7]
    assert deduplicate_passages(no_docs).isEmpty()
