"""Token ids of whole texts equal the tokenizer's own."""

import os

import pyarrow as pa
from tokenizers import Tokenizer

from pricelake.llm.packing import WordTokens


def test_ids_equal_the_tokenizers_on_odd_words():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [None, "", "  ", "a", "it's We'LL o'clock 's", "<|endoftext|> x<|startoftext|>y a<b|c>",
             "12ab34,,é×÷ÀÉß µ 中文 \U0001F600x", "1.5% \x00a\x1fb \x7f c d e", "é Ãÿ --- ... !?9"]
    tokens = WordTokens(tokenizer)
    for _ in range(2):  # the second time all words are remembered
        ids, counts = tokens.encode(pa.array(texts))
        expected = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]
        assert counts.tolist() == [len(e) for e in expected]
        assert ids.tolist() == [i for e in expected for i in e]
