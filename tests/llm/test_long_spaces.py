"""Token ids of texts with very long runs of white space."""

import pyarrow as pa
from tokenizers import Tokenizer

from tidemark.llm.packing import RANKS_FILE, _Encoder


def test_long_runs_of_white_space(tokenizer_path):
    texts = ["a b" + " " * 5000 + "x  y", " " * 3000, "x" + "\n" * 2000 + "y", "x" + " 　" * 2000 + "\n\ny z", "q" + " " * 999 + "w",
             "\t" * 1500 + "\n", "", "q" + " " * 1000 + "\nw", "a\n" + " " * 1500 + "1  ", "end"]
    encoder = _Encoder(tokenizer_path.replace("byte_bpe_50k.json", RANKS_FILE))
    ids, borders = encoder.encode(pa.array(texts))
    expected = Tokenizer.from_file(tokenizer_path)
    for k, text in enumerate(texts):
        assert ids[borders[k]:borders[k + 1]].tolist() == expected.encode(text, add_special_tokens=False).ids
    assert len(encoder.encode(pa.array([" " * 2_000_000 + "x"]))[0]) > 1
