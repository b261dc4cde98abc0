"""Test that token IDs match the tokenizer's output for every dtype used in the shuffle. All texts are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from labelmill.llm.packing import pack_texts
from labelmill.llm.tokens import TOKEN_DTYPE, smallest_token_dtype
from tests.llm.helpers import documents, random_text


@pytest.mark.parametrize(("end_id", "id_bytes"), [(1, 2), (70_000, 4)])
def test_packing_preserves_token_ids_for_each_shuffle_dtype(
    spark, tokenizer_file, end_id, id_bytes
):
    rows = [(number % 5, random_text(number % 5, 30)) for number in range(15)] + [
        (7, None),
        (7, ""),
    ]
    assert smallest_token_dtype(tokenizer_file, end_id).itemsize == id_bytes
    tokenizer = Tokenizer.from_file(tokenizer_file)
    packed = pack_texts(documents(spark, rows), tokenizer_file, 512, end_id)
    actual = [
        (row.doc_id, np.frombuffer(row.token_ids, TOKEN_DTYPE).tolist())
        for row in packed.collect()
    ]
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text in rows
    ]
    assert sorted(actual) == sorted(expected)
