from ledgerline.llm.language import identify_language, language_profiles

# Sentences made up for the test.
SAMPLES = {
    "en": "the weather is nice and the children are playing with their friends in the garden this morning",
    "de": "das wetter ist schön und die kinder spielen heute morgen mit ihren freunden im garten",
    "fr": "il fait beau et les enfants jouent avec leurs amis dans le jardin depuis ce matin",
}


def test_held_out_sentences_are_told_apart(spark, documents):
    rows = [(text, lang) for lang, text in SAMPLES.items()] * 3 + [(None, "en"), ("nichts", None)]
    profiles = language_profiles(spark.createDataFrame(rows, "text string, lang string"))
    texts = {
        1: "The friends are in the garden with the children.",
        2: "DIE FREUNDE SPIELEN IM GARTEN",
        3: "les amis sont dans le jardin",
        4: None,
        5: "",
        6: "123 ... !?",
        7: "…",
        8: "the weather " * 20000,
    }
    got = {r.doc_id: r for r in identify_language(documents(texts), profiles).collect()}
    assert [got[i].lang_pred for i in range(1, 9)] == ["en", "de", "fr", "und", "und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in got.values()) and got[4].score == 0 < got[1].score
    assert identify_language(documents({}), profiles).count() == 0


def test_nothing_learnt(spark, documents):
    profiles = language_profiles(spark.createDataFrame([], "text string, lang string"))
    assert identify_language(documents({1: "some text"}), profiles).first().lang_pred == "und"
