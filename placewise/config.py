"""Per-deployment configuration: column names, code mappings and the directory site's layout."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

# Listing ids of test records, and code-to-label mappings for deal type and status.
TEST_IDS = (0, 1, 14, 15)
DEAL_TYPES = {1: "Venda", 2: "Aluguel", 3: "Temporada"}
STATUSES = {1: "Ativo", 2: "Inativo"}

ACTIVE = STATUSES[1]

# Output columns added by normalisation.
ESTIMATE_COLUMNS = ("cidade_estimada", "bairro_estimado")


@dataclass(frozen=True)
class ListingRules:
    """Column mapping and cleaning rules for a listings table.

    `row_column` must be unique; it defines source order. `loader_columns` are ingestion metadata
    rather than user input, so they are ignored when checking whether a row is empty.
    """

    row_column: str = "row_idx"
    city_column: str = "cidade"
    neighbourhood_column: str = "bairro"
    id_column: str = "id"
    excluded_ids: tuple[int, ...] = TEST_IDS
    codes: Mapping[str, Mapping[int, str]] = field(
        default_factory=lambda: {"id_modalidade": DEAL_TYPES, "status": STATUSES}
    )
    loader_columns: tuple[str, ...] = ("delivered_at",)

    @classmethod
    def places_only(
        cls, row_column: str, city_column: str, neighbourhood_column: str
    ) -> ListingRules:
        """Create rules for a table that has place names but no test records or code columns."""
        return cls(
            row_column,
            city_column,
            neighbourhood_column,
            excluded_ids=(),
            codes={},
            loader_columns=(),
        )

    @property
    def required_columns(self) -> list[str]:
        id_columns = [self.id_column] if self.excluded_ids else []
        return [
            self.row_column,
            *id_columns,
            *self.codes,
            self.city_column,
            self.neighbourhood_column,
        ]


@dataclass(frozen=True)
class Directory:
    """URL template and HTML selectors for a paginated neighbourhood directory.

    `url_template` must contain `{slug}` and `{page}`, and may contain `{state}`. Cities are looked
    up under `state`. Each name is the text of the first `child` element in a `container` element
    with class `css_class`.
    """

    url_template: str = "https://directory.example/{state}/{slug}/bairros/{page}/"
    state: str = "mg"
    container: str = "div"
    css_class: str = "card-header"
    child: str = "strong"

    def __post_init__(self) -> None:
        if any(
            self.url_template.count(placeholder) != 1
            for placeholder in ("{slug}", "{page}")
        ):
            raise ValueError(
                f"{self.url_template} must hold {{slug}} and {{page}} once each."
            )


LISTING_RULES = ListingRules()
DIRECTORY_CONFIG = Directory()
