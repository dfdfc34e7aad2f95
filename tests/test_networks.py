import numpy as np
from tessera.operators.data_parallel import column_matrix, fit_mini_batches


def test_shares_keep_whole_mini_batches(spark):
    rows = [(i % 290, [float(i)]) for i in range(300)]
    df = spark.createDataFrame(rows, "id bigint, x array<double>")

    def step(params, arrays, _seed):
        params["sizes"] = np.append(params["sizes"], len(np.unique(arrays["id"])))
        params["seen"] = np.append(params["seen"], np.sort(arrays["x"]))

    prepare = lambda table: {"x": column_matrix(table, "x")[:, 0].copy(), "id": table.column("id").to_numpy().copy()}
    one, five = (fit_mini_batches(df, "id", {"sizes": np.empty(0), "seen": np.empty(0)}, prepare, step, 1, 2, 64, partitions=n)
                 for n in (1, 5))
    assert one["sizes"].tolist() == five["sizes"].tolist() == 2 * [64, 64, 64, 64, 34]
    assert one["seen"].tolist() == five["seen"].tolist()
    assert sorted(one["seen"][:300]) == sorted(one["seen"][300:]) == list(range(300))
    assert one["seen"][:300].tolist() != one["seen"][300:].tolist()


def test_arrays_that_steps_add_stay_in_the_tasks(spark):
    df = spark.createDataFrame([(i, [1.0]) for i in range(100)], "id bigint, x array<double>")

    def step(params, arrays, _seed):
        params["count"] = params.get("count", np.zeros(1)) + len(arrays["x"])
        params["total"] = params["count"].repeat(300_000)

    prepare = lambda table: {"x": column_matrix(table, "x")}
    for shares in (1, 3):
        found = fit_mini_batches(df, "id", lambda: {"total": np.zeros(1)}, prepare, step, 1, 2, 16, partitions=shares)
        assert found.keys() == {"total"} and found["total"].tolist() == 300_000 * [200.0]
