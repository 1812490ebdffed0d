from ordertide.llm import repeated_passages, tables


def cleaned(spark, texts):
    rows = list(enumerate(texts))
    return [r.text for r in repeated_passages.remove_repeats(
        spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()]


def test_passages_of_very_short_sentences_go(spark):
    """Lists of one or two words a line, and a passage that ends in short sentences; all made up."""
    listed = "\n".join(f"item{i}" for i in range(60))
    shouted = " ".join(f"GO{i}!!" for i in range(9))
    ending = "Here are some seven or eight words. Yes. No. Well. Fine."
    texts = [f"{listed}\n{shouted} {ending} Mine.", f"Other.\n{listed}", f"{shouted} Last.", f"{ending} Own words."]
    assert cleaned(spark, texts) == [texts[0], "Other.\n", "Last.", "Own words."]


def test_one_sentence_of_twenty_words_is_a_passage(spark):
    line = " ".join(f"w{i}" for i in range(20)) + "."
    short = " ".join(f"v{i}" for i in range(19)) + "."
    texts = [f"First. {line} Then. {short} End.", f"Second words. {line} After that.", f"Third words. {short} And so on."]
    assert cleaned(spark, texts) == [texts[0], "Second words. After that.", texts[2]]


def test_joined_rows_are_the_same_when_a_key_is_hot(spark, monkeypatch):
    rows = spark.range(3000).selectExpr("if(id % 3 = 0, 7, id % 50) as key", "id % 900 as other").repartition(3)
    table = rows.groupBy("key").count().withColumnRenamed("count", "n").where("key % 2 = 1").selectExpr("key", "key * 2 as double", "n")
    expected = sorted(map(tuple, rows.join(table.drop("n"), "key").collect()))
    for most in (1, 20, 10**6):
        monkeypatch.setattr(tables, "HOT_KEYS", most)
        assert sorted(map(tuple, tables.join_hot_keys(rows, table, "key").collect())) == expected
    assert tables.join_hot_keys(rows, table.limit(0), "key").isEmpty()
