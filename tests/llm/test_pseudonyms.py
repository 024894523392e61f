import datetime as dt
import re

from brasa.llm.pseudonyms import KEY_CONF, Pseudonyms, iban, luhn, permute, permute_text, pseudonymise, pseudonymised_documents
from pyspark.sql import functions as F

# All values are made up for the test.
VALUES = ["4041894974608795", "4041-8949-7460-8795", "GB82 WEST 1234 5698 7654 32", "+1 (988) 555-2485", "988-555-2485", "42.144.35.254",
          "2024-02-29", "31/12/1999", "12/31/1999", "078-05-1120", "+49 30 1234567", "ann.b7@mail8.example.com", 'token = "0641917ea4e9feb9"']


def test_permutation_is_one_to_one():
    for left, right in ((1, 10), (7, 11), (100, 100)):
        assert len({permute(i, left, right, b"k", "x") for i in range(left * right)}) == left * right
    assert len({permute_text(f"{i:03}", b"k", "x", lambda v: int(v) % 3 == 0) for i in range(0, 1000, 3)}) == 334


def test_values_keep_their_form_and_stay_linked():
    names = Pseudonyms(b"key")
    form = lambda x: re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "0", x)))
    for value in VALUES:
        new, n = names.replace(f"so {value}, he said")
        again, _ = names.replace(f"{value}\n")
        new = new[3:-9]
        assert n == 1 and new != value and again == new + "\n", value
        assert form(new) == form(value) or "." in value
    card = names.replace(VALUES[0])[0]
    assert luhn(card) and names.replace(VALUES[1])[0].replace("-", "") == card
    assert iban(names.replace(VALUES[2])[0].replace(" ", ""))
    assert names.replace("988-555-2485")[0][-8:] == names.replace("(988) 555-2485")[0][-8:]
    assert Pseudonyms(b"other").replace(VALUES[0])[0] != card


def test_other_numbers_stay():
    for text in ("", "4041894974608796 in 2024", "v1.2.3 300.1.1.1", "30/02/2024 is no day", "1234567 people", "a=b: c", "x@y"):
        assert Pseudonyms().replace(text) == (text, 0)


def test_values_side_by_side():
    # Made up for the test.
    for text, private in (("4111 1111 1111 1111 12/27", ["4111 1111 1111 1111"]), ("4111111111111111 123", ["4111111111111111"]),
                          ("1980-02-03 2024-05-06", ["1980-02-03", "2024-05-06"]), ("12 4111111111111111", ["4111111111111111"]),
                          ("415-555-1234 212-555-9876", ["415-555-1234", "212-555-9876"]),
                          ("GB82 WEST 1234 5698 7654 32 2024", ["GB82 WEST 1234 5698 7654 32"])):
        want = text
        for value in private:
            want = want.replace(value, Pseudonyms().replace(value)[0])
        assert Pseudonyms().replace(text) == (want, len(private)), text


def test_brackets_mark_any_phone_number():
    # Made up for the test.
    for text in ("+1 (017) 555-7713", "(911) 555-7713"):
        new, n = Pseudonyms().replace(text)
        assert n == 1 and new != text and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", text)
    assert Pseudonyms().replace("017-555-7713") == ("017-555-7713", 0)


def test_spellings_of_a_number_stay_linked():
    # Made up for the test.
    names = Pseudonyms(b"key")
    digits = lambda text: re.sub(r"\D", "", names.replace(text)[0])
    for same in (["415-555-1234", "+1 415-555-1234", "+14155551234", "1-415-555-1234", "+1 (415) 555-1234", "(415) 555-1234", "415.555.1234"],
                 ["+49 30 1234567", "+49301234567"], ["+351 912 345 678", "+351912345678"]):
        new = {digits(x)[-9 if "+351" in x else -10 if "415" in x else -9:] for x in same}
        assert len(new) == 1 and not new & {re.sub(r"\D", "", same[0])}, same
    assert digits("+49301234567").startswith("49") and digits("+14155551234")[1:4] != "415"


def test_spellings_of_a_date_stay_linked():
    # Made up for the test.
    names, found = Pseudonyms(b"key"), set()
    for text, form in (("1980-03-02", "%Y-%m-%d"), ("1980-03-02T12:00:00Z", "%Y-%m-%dT12:00:00Z"), ("2/3/1980", "%d/%m/%Y"), ("02.03.1980", "%d.%m.%Y"),
                       ("2 March 1980", "%d %B %Y"), ("Mar 2, 1980", "%b %d, %Y")):
        new, n = names.replace(text)
        assert n == 1, text
        found.add(dt.datetime.strptime(new, form).date())
    assert len(found) == 1 and found != {dt.date(1980, 3, 2)}


def test_passwords_with_signs():
    # Made up for the test.
    for text in ("password=hunter2!x", 'passwd: "a1!b2?c3"', "token=abc12345&user=bob"):
        new, n = Pseudonyms().replace(text)
        assert n == 1 and new != text and re.sub("[A-Za-z0-9]", "a", new) == re.sub("[A-Za-z0-9]", "a", text)
        assert "hunter" not in new and ("user" not in text or new.endswith("&user=bob"))
    assert Pseudonyms().replace("password: none given") == ("password: none given", 0)


def test_key_of_the_session(spark, tmp_path):
    spark.createDataFrame([(1, "call 988-555-2485")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    trial = pseudonymised_documents(spark, str(tmp_path)).first().text
    spark.conf.set(KEY_CONF, "made up for the test")
    try:
        private = pseudonymised_documents(spark, str(tmp_path)).first().text
    finally:
        spark.conf.unset(KEY_CONF)
    assert len({trial, private, "call 988-555-2485"}) == 3


def test_rows(spark):
    docs = spark.createDataFrame([(None, "call 988-555-2485", 1), (1, None, 1), (1, "", 1), (2, "word " * 50_000 + VALUES[0], 1)],
                                 "doc_id long, text string, n_replaced int")
    got = docs.select("doc_id", pseudonymise("text").alias("p")).select("doc_id", "p.*").orderBy(F.length("text")).collect()
    assert [r.n_replaced for r in got] == [0, 0, 1, 1] and got[0].text is None and VALUES[0] not in got[3].text
    assert docs.limit(0).select(pseudonymise("text")).count() == 0
