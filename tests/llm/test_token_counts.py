import os
import random

import pytest
import sentencepiece
import tokenizers

from snowline.llm import jobs
from snowline.llm.token_counts import count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_sample_rows
from tests.support import assert_rows_equal, get_data_folder

TEXT_FRAGMENTS = [
    *" \n\t\r\u00a0\u3000\u0085\x1c▁_'.,!東é\u0301İΣ🙂",
    "  ",
    " ",
    " ",
    "'s",
    "the",
    "12",
    "<|endoftext|>",
    "</s>",
]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_reference_token_counter(name: str):
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(
            model_file=get_tokenizer_path(name)
        )
        return lambda text: len(processor.encode(text or ""))
    tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunking_and_batching_preserve_token_counts(spark, name):
    rng = random.Random(1)
    random_texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=40)) for _ in range(1500)]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(1, 30_000),
        "x" * 5000,
        "東京" * 3000,
        " " * 500,
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "One"), (3, "same id")]
    reference_counter = make_reference_token_counter(name)
    counts_df = count_tokens(
        documents(spark, rows), get_tokenizer_path(name), piece_chars=7, batch_bytes=500
    )
    expected = [
        (doc_id, len((text or "").encode()), reference_counter(text), "kept")
        for doc_id, text in rows
    ]
    assert_rows_equal(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "tokens"), expected
    )


def test_empty_table(spark):
    assert (
        count_tokens(
            documents(spark, []), get_tokenizer_path("byte_bpe_50k.json")
        ).collect()
        == []
    )


def test_job_flags_texts_exceeding_context_length(spark):
    reference_counter = make_reference_token_counter("byte_bpe_50k.json")
    counts = [
        (row["doc_id"], len(row["text"].encode()), reference_counter(row["text"]))
        for row in read_sample_rows("documents")
    ]
    assert_rows_equal(
        jobs.token_counts(spark, get_data_folder("sf0.001")),
        [(*row, row[2] > 1024) for row in counts],
    )
