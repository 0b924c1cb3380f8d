import pyarrow as pa

from gridcast.llm import batches


def test_map_texts_releases_memory_after_each_batch(monkeypatch):
    events = []
    monkeypatch.setattr(batches, "release_memory", lambda: events.append("released"))
    monkeypatch.setattr(batches, "whole_text", lambda: pa.array(["one", "two"]))

    class FakeArrowUDF:
        def __init__(self, function, _):
            self.asNondeterministic = lambda: function

    monkeypatch.setattr(batches.F, "arrow_udf", FakeArrowUDF)
    result = batches.map_texts(lambda texts: events.append("mapped") or texts, "string")
    assert result.to_pylist() == ["one", "two"] and events == ["mapped", "released"]
