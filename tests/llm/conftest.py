from __future__ import annotations

import pytest

from tests.support.sessions import SMALL_GROUP_CONF, create_session


@pytest.fixture(scope="module", params=["whole groups", "split groups"])
def either_path(request, spark):
    return create_session(
        spark, SMALL_GROUP_CONF if request.param == "split groups" else {}
    )
