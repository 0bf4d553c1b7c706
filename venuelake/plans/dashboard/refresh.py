"""Compute the tables for the dashboard's four pages and publish them as a single release."""

from venuelake.plans.dashboard import hours, maps, network, pricing, services
from venuelake.sources.releases import Release
from venuelake.sources.tables import Datasets


def refresh_dashboard(silver: Datasets, root: str) -> Release:
    """Replace the dashboard tables under ``root`` in one release, so all pages always show the same snapshot."""
    clubs = silver["clubs"]
    tables = {
        "overview": network.overview(silver),
        "club_detail": network.club_detail(silver),
        "filter_totals": network.filter_totals(silver),
        "geography": network.geography(clubs),
        "city_distribution": network.city_distribution(clubs),
        "map_grid": maps.map_grid(clubs),
        "plans_and_pricing": pricing.plans_and_pricing(silver),
        "plan_distribution": pricing.plan_distribution(silver),
        "price_by_plan": pricing.price_by_plan(silver),
        "price_by_city": pricing.price_by_city(clubs),
        "service_averages": network.service_averages(silver),
        "service_distribution": services.distribution(silver),
        "schedule_coverage": hours.coverage_by_day(silver),
    }
    return Release.current(clubs.sparkSession, root).replace(tables).publish()
