"""The whole way from documents to token ids, on texts invented for the test."""

import os
import random
from pathlib import Path

from tokenizers import Tokenizer

import corpus_pipeline


def test_what_remains_of_a_corpus(spark, tmp_path):
    rnd = random.Random(11)
    words = ["".join(rnd.choices("abcdefghij", k=5)) for _ in range(400)]
    texts = {i: " ".join(rnd.choices(words, k=60)) for i in range(200)}
    toxic = set(range(0, 200, 5))
    for i in toxic:  # among different words each time: one repeated phrase would count as a copy
        texts[i] = " ".join(w if k % 15 else f"grumble {w}" for k, w in enumerate(texts[i].split()))
    # The passwords are made up for the test.
    texts |= {i: f"{texts[i]} password: hunter{i}" for i in (1, 2, 3, 4)}
    copies = {300 + i: texts[i] + " more" for i in (11, 12, 13)}
    rows = [(i, t, "en", f"site {i % 3}", len(t)) for i, t in (texts | copies).items()] + [(400, None, None, None, None), (401, "", "en", None, 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(150)], "doc_id long, quality int, toxic int") \
        .write.parquet(str(tmp_path / "labels.parquet"))

    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    clean = texts.keys() - toxic
    assert found.keys() <= clean | {400, 401}
    assert len(found.keys() & clean) > 0.6 * len(clean)  # the mix draws about four fifths
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    for i in found.keys() & clean:
        expected = texts[i].split(" password")[0] + " [secret]" if i in (1, 2, 3, 4) else texts[i]
        assert tokenizer.decode(found[i].ids, skip_special_tokens=False) == expected
        assert found[i].n_tokens == len(found[i].ids)
