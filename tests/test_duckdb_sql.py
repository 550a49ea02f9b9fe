"""Every query that carries DuckDB SQL returns what that SQL returns."""

import importlib
import os
import pkgutil

import pytest

import candela.catalog as catalog
from tests.compare import diff
from tests.conftest import duck


def _cases():
    out = []
    for info in pkgutil.iter_modules(catalog.__path__):
        mod = importlib.import_module(f"candela.catalog.{info.name}")
        for attr in dir(mod):
            fn = getattr(mod, attr[:-4].lower(), None)
            if attr.endswith("_SQL") and fn is not None and fn.__module__ == mod.__name__:
                out.append((info.name, attr[:-4].lower()))
    return sorted(out)


CASES = _cases()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES)
def test_matches_duckdb_sql(spark, data_root, scale, module, name):
    root = os.path.join(data_root, scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables beside the scale folders")
    mod = importlib.import_module(f"candela.catalog.{module}")
    got = getattr(mod, name)(spark, root).toPandas()
    want = duck(root).execute(getattr(mod, name.upper() + "_SQL")).df()
    assert diff(got, want) is None, diff(got, want)
