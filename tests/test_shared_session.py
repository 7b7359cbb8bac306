"""Test the models in a SparkSession already used by other jobs. All member data is synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from gymfold.learning import closing
from gymfold.sources.scratch import sized
from tests.support.club import Club
from tests.support.compare import collect_values
from tests.support.sessions import create_session


@pytest.fixture
def used_session(spark):
    session = create_session(spark)
    sized(session.range(3))
    return session


@pytest.fixture
def members(tmp_path):
    """Write ten memberships expiring in January and ten in April.

    Every second member has a payment and a renewal.
    """
    club, signup_date = Club(), date(2024, 12, 1)
    for i, end in enumerate([date(2025, 1, 15)] * 10 + [date(2025, 4, 15)] * 10):
        member_key = {"id_usuario": club.add("usuarios", fecha_registro=signup_date)}
        club.add(
            "usuarios_membresias", **member_key, fecha_inicio=signup_date, fecha_fin=end
        )
        if i % 2:
            club.add("pagos", **member_key, fecha_pago=datetime(2024, 12, 1))
            club.add(
                "usuarios_membresias",
                **member_key,
                fecha_inicio=end,
                fecha_fin=date(2026, 1, 1),
            )
    return club.write(tmp_path)


def test_renewal_predictions_in_reused_session(used_session, members):
    probabilities = collect_values(
        closing.predict_renewal(used_session, members), "probabilidad", "id"
    )
    assert len(probabilities) == 10
    assert 0 < max(probabilities[::2]) < 0.5 < min(probabilities[1::2]) < 1


def test_backtests_in_reused_session(used_session, members):
    results = {
        row.modelo: row
        for row in closing.model_backtests(used_session, members).collect()
    }
    assert (results["renovacion"].casos, results["renovacion"].valor) == (10, 1.0)
