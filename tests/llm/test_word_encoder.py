"""Remembered words against encoding each text whole."""

import os
import random

from fxledger.llm import packing


def test_words_are_forgotten_and_learned_again_without_a_trace():
    """Texts made up for the test, some with the tokenizer's control strings in them."""
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2, limit=40)
    rng = random.Random(3)
    common = ["The", "of", "it's", "naïve", "<|endoftext|>", "x<|startoftext|>y", "<|endoftext|><|endoftext|>", "日本語", "3.14"]
    asked = []
    encode = encoder.tokenizer

    class Counting:
        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return encode.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counting()
    for _ in range(30):
        texts = [" ".join(rng.choice([*common, f"w{rng.randrange(10_000)}"]) for _ in range(rng.randrange(60))) for _ in range(3)]
        ids, ends = encoder.encode([t.encode() for t in texts])
        whole = [[*encode.encode(t, add_special_tokens=False).ids, 2] for t in texts]
        assert ids.tolist() == sum(whole, []) and ends.tolist() == [sum(map(len, whole[: i + 1])) for i in range(3)]
    assert sum("日本語" in text for text in asked) <= 2, "words that recur are kept"
