"""Very long white space has the tokenizer library's ids, like any other text."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

from odoline.llm.packing import token_pieces
from odoline.llm.tokenizers_io import tokenizer_file


def test_millions_of_spaces_and_line_breaks(spark):
    content = tokenizer_file("byte_bpe_50k.json")
    texts = {1: "a" + " " * 2_000_000 + "b", 2: "\n" * 2_000_000, 3: "short  text <|endoftext|>", 4: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    found: dict[int, list] = {}
    for row in token_pieces(docs, content, capacity=1 << 22).orderBy("doc_id", "piece").collect():
        found.setdefault(row["doc_id"], []).extend(np.frombuffer(row["ids"], "<u4").tolist())
    library = Tokenizer.from_str(content)
    assert found == {k: [*library.encode(t or "", add_special_tokens=False).ids, 0] for k, t in texts.items()}
