import os

import numpy as np

from adtally.llm.tensor_graphs import Graph


def test_graph_supports_constants_attributes_and_dynamic_shapes():
    graph = Graph()
    blocks = graph.input("blocks", np.float64, "count", 2, 200)
    matrix = np.arange(600.0).reshape(3, 200).T
    products = graph.apply(
        "Transpose", graph.apply("MatMul", blocks, matrix), perm=(0, 2, 1)
    )
    run_graph = graph.function(products, graph.apply("Flatten", products, axis=-1))
    for batch_size in (1, 4):
        values = np.arange(batch_size * 400.0).reshape(batch_size, 2, 200)
        transposed, flattened = run_graph({"blocks": values})
        assert transposed.tolist() == (values @ matrix).mT.tolist()
        assert flattened.tolist() == transposed.reshape(-1, 2).tolist()


def test_disables_onnx_runtime_telemetry(monkeypatch):
    monkeypatch.delenv("ORT_DISABLE_TELEMETRY", raising=False)
    graph = Graph()
    graph.function(graph.apply("Relu", graph.input("values", np.float32, 1)))
    assert os.environ["ORT_DISABLE_TELEMETRY"] == "1"
