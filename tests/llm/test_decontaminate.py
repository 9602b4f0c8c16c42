"""Leaked benchmark questions, copied and with other values."""

from pyspark.sql import functions as F

from lakesync.llm.decontaminate import leaked_questions, slot_words, template_words, without_questions

# Invented questions and documents.
QUESTIONS = [
    (1, "A train leaves the old station with Anna and travels 60 km before it stops, then another 60 km to reach Anna again."),
    (2, "How many blue marbles are left in the wooden box after the game ends?"),
    (3, "Too short for windows."), (4, None),
]
FILLER = "Nothing in this long opening sentence has to do with any question. "


def test_copies_and_consistent_changes_are_found(spark):
    docs = [
        (1, FILLER + QUESTIONS[0][1] + " " + FILLER),
        (2, FILLER + "A train leaves the old station with Boris and travels 75 miles before it stops, then another 75 miles to reach Boris again."),
        (3, "A train leaves the old station with Boris and travels 75 km before it stops, then another 80 km to reach Carla again."),
        (4, "HOW MANY blue marbles are left in the wooden box after the game ends"), (4, None),
        (5, FILLER * 3), (6, ""), (None, QUESTIONS[1][1]), (7, "Too short for windows."),
    ]
    table = spark.createDataFrame([(*d, 0, 0) for d in docs], "doc_id long, text string, item_id int, hash int")
    questions = spark.createDataFrame(QUESTIONS, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in leaked_questions(table, questions).collect()}
    assert found == {(1, 1), (2, 1), (4, 2), (None, 2), (7, 3)}
    assert leaked_questions(table.limit(0), questions).isEmpty()
    assert leaked_questions(table, questions.limit(0)).isEmpty()


def leaks(spark, docs, questions):
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    questions = spark.createDataFrame(questions, "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in leaked_questions(docs, questions).collect()}


def test_added_words_and_longer_names_do_not_hide_a_copy(spark):
    half = "the old miller carries heavy sacks of grain over the narrow bridge while his two sons wait near the river"
    rest = "and every evening they count what is left in the barn before anyone is allowed to eat supper at home"
    trip = "How long does the slow night train to Boston need when it must stop at every small village on the way?"
    docs = [
        (1, f"{FILLER}{half} patiently {rest}. {FILLER}"), (2, FILLER + trip.replace("Boston", "New York")),
        (3, FILLER + trip.replace("to Boston", "to\nBoston")), (4, f"{half}. " + FILLER * 9 + rest[:30]), (5, FILLER),
    ]
    assert leaks(spark, docs, [(1, f"{half} {rest}"), (2, trip)]) == {(1, 1), (2, 2), (3, 2)}


def test_names_that_begin_a_sentence(spark):
    text = "{0} has 5 apples. {1} has 3 apples. {0} gives 2 apples to {1}. How many apples does {0} have now?"
    docs = [(1, FILLER + text.format("Boris", "Carla")), (2, FILLER + text.format("Boris", "Carla").replace(". ", ".\n")), (3, FILLER)]
    assert leaks(spark, docs, [(1, text.format("Tom", "Anna"))]) == {(1, 1), (2, 1)}


def test_questions_without_windows_and_rows_without_own_ids(spark):
    questions = [(1, "Who wrote the novel Moby Dick?"), (1, "What is 12 km plus 15 km minus 3 km?"), (None, QUESTIONS[1][1])]
    docs = [
        (1, FILLER + "who wrote the novel Moby Dick"), (2, f"{FILLER}{questions[1][1]} {FILLER}"), (3, "What is 12 km plus 16 km minus 3 km?"),
        (None, questions[0][1]), (None, FILLER), (4, QUESTIONS[1][1]), (5, FILLER), (5, questions[0][1]),
    ]
    assert leaks(spark, docs, questions) == {(1, 1), (2, 1), (None, 1), (4, None), (5, 1)}
    docs, questions = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(questions, "item_id long, text string")
    assert sorted((r.doc_id for r in without_questions(docs, questions).collect()), key=str) == [3, 5, None]


def test_each_template_word_has_its_slot_word(spark, data_root):
    texts = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("text")
    texts = texts.union(spark.createDataFrame([("In New York Anna's 5 km, 3.5kg of =Tea= The End\nBob 7 Miles",)], "text string"))
    words, slots = template_words(F.col("text")), slot_words(F.col("text"))
    assert texts.where(F.size(words) != F.size(slots)).isEmpty()


def test_short_questions_match_only_as_sentences_of_their_own(spark):
    questions = [(1, "True or false?"), (2, "Why?"), (3, "Is it 3.5 km? Say why.")]
    docs = [
        (1, "Nobody knows whether it is true or false that fish sleep, nor why."), (2, "Fish sleep.\nTrue or false"), (3, "1) WHY?"),
        (4, "Fish sleep: true or false? Tell us."), (5, "They asked: is it 3.5 km? Say why."), (6, "Is it 3.5 km? Say why not."), (7, "..."),
    ]
    assert leaks(spark, docs, questions) == {(2, 1), (3, 2), (4, 1), (5, 3)}


def test_two_values_of_a_question_need_two_values(spark):
    text = "On Monday {0} walks 12 km along the quiet river while {1} rides her bicycle for {2} km up the steep hill behind the mill."
    docs = [(1, text.format("Carla", "Dora", 19).replace("12", "11")), (2, text.format("Carla", "Carla", 11).replace("12", "11"))]
    assert leaks(spark, docs, [(1, text.format("Anna", "Berta", 15))]) == {(1, 1)}


def test_columns_with_the_names_used_inside_stay(spark):
    docs = spark.createDataFrame([(1, "a b c", 5, "x"), (2, None, 6, "y")], "doc_id long, text string, doc_key int, document string")
    kept = without_questions(docs, spark.createDataFrame(QUESTIONS, "item_id long, text string"))
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == sorted(map(tuple, docs.collect()))
