"""Language identification: the convolution against a direct one, and accuracy on held-out texts."""

import random

import numpy as np

from cadastra.llm.languages import PAD, WIDTHS, WINDOW, LanguageNet, find_languages, fit_languages


def test_pooled_responses_equal_a_direct_convolution():
    network, rng = LanguageNet(["x", "y"]), np.random.default_rng(3)
    codes = rng.integers(0, 256, (3, WINDOW)).astype(np.int16)
    pooled, _ = network._pooled(codes)
    for i, width in enumerate(WIDTHS):
        for f in (i * network.filters, (i + 1) * network.filters - 1):
            weights = network.weights["filters"][: width * network.size, f]
            for row, best in zip(codes, pooled[:, f]):
                vectors = network.weights["vectors"][[*row, *[PAD] * width]]
                direct = max(float(vectors[at : at + width].reshape(-1) @ weights) for at in range(WINDOW))
                assert abs(direct - best) < 1e-3


def test_languages_of_held_out_texts(spark, odd, none):
    # made-up languages with words of their own
    words = {"en": ["the", "and", "river", "with"], "fr": ["être", "les", "eaux", "où"], "de": ["über", "nicht", "wächst", "und"]}
    rng = random.Random(6)
    rows = [(i, lang, " ".join(rng.choices(words[lang], k=rng.randint(5, 80)))) for i, lang in enumerate(rng.choices([*words], k=400))]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    network = fit_languages(docs.where("doc_id >= 100"))
    found = find_languages(docs.where("doc_id < 100"), network).join(docs, "doc_id")
    assert found.where("lang_pred = lang and score > 0.5").count() >= 97
    oddly = {r["doc_id"]: r for r in find_languages(odd, network).collect()}
    assert [oddly[i]["lang_pred"] for i in (3, 4, 5)] == ["und"] * 3 and oddly[8]["lang_pred"] in words
    unfitted = fit_languages(docs.limit(0))
    assert {(r["lang_pred"], r["score"]) for r in find_languages(odd, unfitted).collect()} == {("und", 0.0)}
    assert find_languages(none, network).count() == 0
