"""Specifications for the six built-in retail feeds."""

from quayside.spec import FACT, FeedSpec, Field

PRICE_TYPE = "decimal(18,4)"

CATEGORY = FeedSpec(
    "CATEGORIE",
    fields=(
        Field("cd_categorie", max_length=50),
        Field("lb_categorie", max_length=100),
    ),
    key=("cd_categorie",),
)

SUBCATEGORY = FeedSpec(
    "SOUS_CATEGORIE",
    fields=(
        Field("cd_sous_categorie", max_length=50),
        Field("lb_sous_categorie", max_length=100),
        Field("cd_categorie", max_length=100),
    ),
    key=("cd_sous_categorie",),
    parents=(CATEGORY,),
)

CLIENT_TYPE = FeedSpec(
    "TYPE_CLIENT",
    fields=(
        Field("cd_type_client", max_length=50),
        Field("lb_type_client", max_length=100),
    ),
    key=("cd_type_client",),
)

CLIENT = FeedSpec(
    "CLIENT",
    fields=(
        Field("id_client", max_length=50),
        Field("nom_client", max_length=100),
        Field("pren_client", max_length=100),
        Field("cd_postal_client", max_length=100, required=False),
        Field("ville_client", max_length=100),
        Field("pays_client", max_length=100),
        Field("region_client", max_length=100),
        Field("cd_type_client", max_length=50),
    ),
    key=("id_client",),
    parents=(CLIENT_TYPE,),
)

PRODUCT = FeedSpec(
    "PRODUIT",
    fields=(
        Field("cd_produit", max_length=50),
        Field("nom_produit", max_length=200),
        Field("prix_achat_produit", PRICE_TYPE),
        Field("prix_vente_produit", PRICE_TYPE),
        Field("cd_sous_categorie", max_length=50),
    ),
    key=("cd_produit",),
    parents=(SUBCATEGORY,),
)

SALE = FeedSpec(
    "VENTE",
    fields=(
        Field("id_vente", max_length=50),
        Field("cd_produit", max_length=50),
        Field("dt_vente", "timestamp_ntz"),
        Field("id_client", max_length=50),
        Field("qte_vente", "int"),
        Field("prix_achat", PRICE_TYPE),
        Field("prix_vente", PRICE_TYPE),
    ),
    key=("id_vente", "cd_produit"),
    kind=FACT,
    parents=(PRODUCT, CLIENT),
)

# In load order: every feed comes after its parents.
FEEDS = (CATEGORY, SUBCATEGORY, CLIENT_TYPE, CLIENT, PRODUCT, SALE)
