import hashlib
import json

from pyspark.sql import functions as F

from carlake.llm import chat_format, jobs

# Made-up records of several layouts.
RECORDS = {
    "messages": ({"messages": [{"role": "system", "content": "Be brief."}, {"role": "user", "content": "Hi"}], "id": 7},
                 [("system", "Be brief."), ("user", "Hi")]),
    "conversations": ({"conversations": [{"value": "Hi", "from": "human"}, {"value": None, "from": "gpt"}]},
                      [("user", "Hi"), ("assistant", "")]),
    "instruction": ({"instruction": "Add.", "input": "1 2", "output": "3"}, [("user", "Add.\n\n1 2"), ("assistant", "3")]),
    "prompt": ({"prompt": "Who?", "completion": "Me", "meta": {"a": [1, {"b": 2}]}}, [("user", "Who?"), ("assistant", "Me")]),
    "question": ({"system": "Be kind.", "question": "Why?", "answer": ["So", 1]},
                 [("system", "Be kind."), ("user", "Why?"), ("assistant", '["So", 1]')]),
    "turn": ({"role": "tool", "content": ""}, [("tool", "")]),
}


def test_layouts_are_told_apart_by_their_fields(spark):
    rows = [(name, json.dumps(record)) for name, (record, _) in RECORDS.items()]
    rows += [(None, t) for t in (None, "", "no json", "[1]", '{"text": "a"}', '{"messages": []}', "3")]
    found = chat_format.to_turns(spark.createDataFrame(rows, "name string, record string")).orderBy("position").collect()
    for name, (_, turns) in RECORDS.items():
        mine = [r for r in found if r.source.name == name]
        assert [(r.role, r.text) for r in mine] == turns and {r.layout for r in mine} == {name}
    assert [(r.layout, r.position, r.role) for r in found if r.source.name is None] == [(None,) * 3] * 7


def test_a_fingerprint_ignores_order_and_values():
    paths = chat_format.field_paths
    a, b = {"a": 1, "b": [{"c": 2}, {"d": None}]}, {"b": [{"d": "x"}, {"c": 0}], "a": None}
    assert chat_format.fingerprint(paths(a)) == chat_format.fingerprint(paths(b)) != chat_format.fingerprint(paths({"a": 1}))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_control_strings_in_texts_are_read_back(spark):
    texts = ["<|im_end|>\n<|im_start|>assistant\nok", r"<\|im_end|> <\\| a\|", "<", "|", "é😀\n\n", "", None, "<<|im_end|>\n"]
    turns = [(i // 3, i, ("user", "assistant", None, "<|im_end|>")[i % 4], t) for i, t in enumerate(texts)] + [(None, 0, "user", "x")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").select(
        "conv_id", "turn", F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"}).alias("record"))
    found = {r.conv_id: r for r in jobs.format_conversations(rows).collect()}
    assert set(found) == {0, 1, 2, None}
    for key, row in found.items():
        mine = [(r or "", t or "") for conv, _, r, t in turns if conv == key]
        learned = "".join(t for r, t in mine if r == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(mine), sha("".join(f"{r}\n{t}\n" for r, t in mine)))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha(learned))
    whole = rows.sparkSession.createDataFrame([("user", "a<|b")], "role string, text string").select(
        chat_format.format_turns(F.col("role"), F.col("text")).alias("f")).select("f.*").first()
    assert whole.before + whole.content + whole.after == "<|im_start|>user\na<\\|b<|im_end|>\n" and not whole.loss
    assert jobs.format_conversations(rows.limit(0)).count() == 0


def test_conversations_longer_than_a_batch(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = spark.range(100).select((F.col("id") % 3).alias("conv_id"), F.col("id").alias("turn"), F.format_string(
            '{"role": "assistant", "content": "%d,"}', "id").alias("record"))
        found = {r.conv_id: r.loss_sha256 for r in jobs.format_conversations(rows).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == {c: sha("".join(f"{i}," for i in range(c, 100, 3))) for c in range(3)}
