"""Site index pages that list races by season, location and driver."""

from __future__ import annotations

from pyspark.sql import DataFrame

from racetrace.functions.expressions import literal, alias_exprs
from racetrace.functions.text import render_template, escape_html
from racetrace.operators.ordered import OrderedGroups
from racetrace.operators.running import max_dense_rank, row_number
from racetrace.racing.pages import html_page_expr

LINKS_PER_PAGE = 500

# Maps each site directory to the column it groups races by.
_DIRECTORY_COLUMNS = {
    "Seasons": "year",
    "Locations": "location",
    "Drivers": "full_name",
}


def render_index_pages(
    starters: DataFrame, links_per_page: int = LINKS_PER_PAGE
) -> DataFrame:
    """Return the ``page`` name and ``html`` of ``index.html``, the three directories and each entry's race list.

    ``starters`` has one row per race and car, with the race's ``page``, its heading and the driver's name. Listings
    are paginated at ``links_per_page`` links, so a whole season is never collected in a single task.
    """
    return render_listing_pages(build_race_links(starters), links_per_page).drop(
        "listing"
    )


def build_race_links(starters: DataFrame) -> DataFrame:
    """Map each ``race`` and its ``page`` to the ``listing`` and ``name`` of its entry in each ``directory``."""
    stack_args = ", ".join(
        f"'{directory}', string({column})"
        for directory, column in _DIRECTORY_COLUMNS.items()
    )
    return starters.selectExpr(
        "*", f"stack({len(_DIRECTORY_COLUMNS)}, {stack_args}) AS (directory, entry)"
    ).select(
        "directory",
        "page",
        *alias_exprs(
            race="concat_ws(', ', year, meeting_name, location, 'race ' || race)",
            name="coalesce(entry, 'Unknown')",
            listing="lower(directory) || '-' || coalesce(md5(entry), 'unknown')",
        ),
    )


def render_listing_pages(
    race_links: DataFrame, links_per_page: int, listing_filter: DataFrame | None = None
) -> DataFrame:
    """Render the front page and the listing pages from the full output of :func:`build_race_links`.

    If ``listing_filter`` is given, only its ``listing`` values are rendered alongside the front page.
    """
    # Emit two links per row: from the entry's listing to the race, and from the directory to the entry.
    links = race_links.selectExpr(
        """stack(2, listing, name, race, page, lower(directory), directory, name, listing || '-1.html')
           AS (listing, title, text, target)"""
    )
    links = (
        links
        if listing_filter is None
        else links.join(listing_filter, "listing", "left_semi")
    ).distinct()

    item_expr = render_template(
        '<li><a href="{target}">{text}</a></li>',
        target="target",
        text=escape_html("text"),
    )
    pages = (
        OrderedGroups.of(links, ["listing"], ["text", "target"])
        .over(place=row_number(), links=max_dense_rank())
        .with_columns(
            number=f"(place - 1) DIV {links_per_page:d} + 1",
            item=f"struct(place, {item_expr} AS html)",
        )
        .aggregate(
            "title",
            "number",
            items="sort_array(collect_list(item)).html",
            has_next="max(place) < max(links)",
        )
        .rows()
    )
    content_expr = render_template(
        '<ul>\n{items}\n</ul>\n<nav><a href="index.html">All races</a>{earlier}{later}</nav>',
        items=r"array_join(items, '\n')",
        earlier=_page_link_expr("number > 1", "number - 1", "Previous"),
        later=_page_link_expr("has_next", "number + 1", "Next"),
    )
    html_expr = html_page_expr("title", escape_html("title"), content_expr)
    listing_pages = pages.select(
        "listing", *alias_exprs(page=_page_name_expr("number"), html=html_expr)
    )

    directory_items = "".join(
        f'<li><a href="{name.lower()}-1.html">{name}</a></li>'
        for name in _DIRECTORY_COLUMNS
    )
    index_content_expr = f"IF(count(*) = 0, '<p>There are no races yet.</p>', {literal(f'<ul>{directory_items}</ul>')})"
    index_columns = alias_exprs(
        listing="'index'",
        page="'index.html'",
        html=html_page_expr("'Races'", "'Races'", index_content_expr),
    )
    return listing_pages.union(race_links.select(*index_columns))


def _page_name_expr(page_number: str) -> str:
    return render_template(
        "{listing}-{number}.html", listing="listing", number=page_number
    )


def _page_link_expr(condition: str, page_number: str, text: str) -> str:
    link_expr = render_template(
        '<a href="{page}">{text}</a>',
        page=_page_name_expr(page_number),
        text=literal(text),
    )
    return f"IF({condition}, {link_expr}, '')"
