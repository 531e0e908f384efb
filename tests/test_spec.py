from dataclasses import replace

import pytest

from quayside.retail import CATEGORY, FEEDS, PRODUCT, SALE
from quayside.spec import Field, build_feed_specs


def test_feeds_are_listed_after_their_parents():
    assert all(
        FEEDS.index(parent) < FEEDS.index(spec)
        for spec in FEEDS
        for parent in spec.parents
    )


def test_only_dimensions_have_an_active_flag():
    assert CATEGORY.table_columns[2:] == [
        "lb_nom_fichier",
        "dt_insertion",
        "bl_ligne_active",
        "lb_job_name",
    ]
    assert SALE.table_columns[7:] == ["lb_nom_fichier", "dt_insertion", "lb_job_name"]


@pytest.mark.parametrize(
    "change",
    [
        {"name": "produit'"},
        {"kind": "cube"},
        {"key": ()},
        {"key": ("unknown",)},
        {"tracked": ("unknown",)},
        {"parents": (CATEGORY,)},
        {"on_conflict": "keep_all"},
        {"on_conflict": "random"},
        {"delimiter": "||"},
        {"fields": (Field("cd_produit", required=False), *PRODUCT.fields[1:])},
        {"fields": (*PRODUCT.fields[:-1], Field("cd_sous_categorie", "int"))},
    ],
)
def test_invalid_feed_spec_raises_on_construction(change):
    with pytest.raises(ValueError):
        replace(PRODUCT, **change)


@pytest.mark.parametrize(
    "arguments",
    [
        {"name": "a b"},
        {"name": "outcome"},
        {"type": "blob"},
        {"type": "int", "max_length": 3},
        {"type": "int", "format": "yyyy"},
    ],
)
def test_invalid_field_raises_on_construction(arguments):
    with pytest.raises(ValueError):
        Field(**{"name": "a", **arguments})


def test_feed_specs_can_be_built_from_dicts():
    town = {
        "name": "TOWN",
        "fields": [{"name": "town_id", "type": "int"}],
        "key": ["town_id"],
    }
    shop = {
        **town,
        "name": "SHOP",
        "fields": [{"name": "code"}, *town["fields"]],
        "key": ["code"],
        "parents": ["TOWN"],
    }
    town_spec, shop_spec = build_feed_specs([town, shop])
    assert shop_spec.parents == (town_spec,)
    assert shop_spec.tracked_columns == ["town_id"]
    with pytest.raises(ValueError, match="declared before"):
        build_feed_specs([shop, town])
