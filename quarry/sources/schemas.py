"""Declared schemas of the input tables the jobs read.

Jobs read with these schemas instead of trusting whatever a file claims, so a
missing column or a changed type stops the job before it writes anything.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

CASE_REPORTS = (
    "iso_code STRING, continent STRING, location STRING, date DATE, population BIGINT, "
    "total_cases BIGINT, new_cases BIGINT, total_deaths BIGINT, new_deaths BIGINT, "
    "reproduction_rate DOUBLE"
)

VACCINATION_REPORTS = (
    "iso_code STRING, continent STRING, location STRING, date DATE, total_tests BIGINT, "
    "positive_rate DOUBLE, total_vaccinations BIGINT, people_vaccinated BIGINT, "
    "new_vaccinations STRING"
)

PROPERTY_SALES = (
    "unique_id BIGINT, parcel_id STRING, land_use STRING, property_address STRING, "
    "sale_date TIMESTAMP, sale_price DECIMAL(18,2), legal_reference STRING, "
    "sold_as_vacant STRING, owner_name STRING, owner_address STRING, acreage DOUBLE, "
    "tax_district STRING, land_value BIGINT, building_value BIGINT, total_value BIGINT, "
    "year_built INT, bedrooms INT, full_bath INT, half_bath INT"
)

CONTACT_LIST = (
    "row_no BIGINT, customer_id BIGINT, first_name STRING, last_name STRING, "
    "phone_number STRING, address STRING, paying_customer STRING, "
    "do_not_contact STRING, not_useful_column STRING"
)

AREA_POPULATION = (
    "area_code STRING, rank BIGINT, area_name STRING, capital STRING, continent STRING, "
    "pop_2022 DOUBLE, pop_2020 DOUBLE, pop_2015 DOUBLE, pop_2010 DOUBLE, "
    "pop_2000 DOUBLE, pop_1990 DOUBLE, pop_1980 DOUBLE, pop_1970 DOUBLE, "
    "area_km2 DOUBLE, density_km2 DOUBLE, growth_rate DOUBLE, world_population_pct DOUBLE"
)

QUOTE_POLLS = (
    "response_id BIGINT, poll_no BIGINT, page_start INT, requested_at TIMESTAMP, "
    "landed_at TIMESTAMP, http_status INT, error STRING, body STRING"
)

FETCHED_PAGES = (
    "page_id BIGINT, url STRING, fetched_at TIMESTAMP, http_status INT, "
    "content_type STRING, html STRING"
)

LISTINGS = (
    "id BIGINT, listing_url STRING, scrape_id BIGINT, last_scraped DATE, name STRING, "
    "summary STRING, description STRING, host_id BIGINT, host_name STRING, "
    "host_since DATE, host_response_rate STRING, host_is_superhost STRING, "
    "host_listings_count BIGINT, neighbourhood_cleansed STRING, city STRING, "
    "state STRING, zipcode BIGINT, latitude DOUBLE, longitude DOUBLE, "
    "property_type STRING, room_type STRING, accommodates BIGINT, bathrooms DOUBLE, "
    "bedrooms BIGINT, beds BIGINT, amenities STRING, price BIGINT, weekly_price BIGINT, "
    "cleaning_fee BIGINT, minimum_nights BIGINT, availability_365 BIGINT, "
    "number_of_reviews BIGINT, review_scores_rating BIGINT, reviews_per_month DOUBLE, "
    "first_review DATE, last_review DATE, instant_bookable STRING, "
    "cancellation_policy STRING"
)

LISTING_CALENDAR = "listing_id BIGINT, date DATE, available STRING, price BIGINT"

POSTAL_AREAS = "zipcode BIGINT, area_label STRING, latitude DOUBLE, longitude DOUBLE"

DECLARED = {
    "case_reports": CASE_REPORTS,
    "vaccination_reports": VACCINATION_REPORTS,
    "property_sales": PROPERTY_SALES,
    "contact_list": CONTACT_LIST,
    "area_population": AREA_POPULATION,
    "quote_polls": QUOTE_POLLS,
    "fetched_pages": FETCHED_PAGES,
    "listings": LISTINGS,
    "listing_calendar": LISTING_CALENDAR,
    "postal_areas": POSTAL_AREAS,
}


def declared_schema(table: str) -> StructType:
    """The declared StructType of a known input table."""
    return StructType.fromDDL(DECLARED[table])
