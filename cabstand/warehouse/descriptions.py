"""Column comments for the star schema, shown by ``DESCRIBE`` and analysis tools."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cabstand.services import FIELDS

COLUMN_DESCRIPTIONS = {
    **{name: description for name, (_, description) in FIELDS.items()},
    "trip_id": "Hash of the vendor, both times and both zones; one per trip",
    "vendor_id": "Provider of the meter; key of dim_vendor",
    "rate_code_id": "Tariff that applied; key of dim_rate_code",
    "payment_type_id": "Means of payment; key of dim_payment_type",
    "pickup_location_id": "Zone in which the trip began; refers to dim_zones",
    "dropoff_location_id": "Zone in which the trip ended; refers to dim_zones",
    "trip_duration": "Whole minutes from pickup to dropoff",
    "service_type": "yellow or green; a trip that both report is green",
    "trip_type_description": "How the trip was booked",
    "store_and_fwd_description": "How the record reached the provider",
    "pickup_month": "First day of the pickup's month; filter on it to skip other months",
    "vendor_name": "Name of the provider; null for an unlisted id",
    "location_id": "Number of the zone",
    "borough": "Borough that the zone lies in",
    "zone": "Name of the zone; several zones may share one",
    "service_zone": "Class of the zone",
    "payment_type_description": "Name of the means of payment",
    "rate_code_description": "Name of the tariff",
    "rate_code_group": "Kind of tariff",
    "year": "Year of the pickup",
    "month": "Month of the pickup",
    "pickup_borough": "Borough of the pickup zone; null for an unknown zone",
    "pickup_zone": "Name of the pickup zone; null for an unknown zone",
    "pickup_service_zone": "Class of the pickup zone; null for an unknown zone",
    "total_trips": "Number of trips",
    "total_pickups": "Number of trips that began in the zone",
    "total_passengers": "Sum of the passengers",
    "total_distance_miles": "Sum of the distances",
    "total_fare": "Sum of the metered fares in dollars",
    "total_tips": "Sum of the recorded tips in dollars; null if none is recorded",
    "total_revenue": "Sum of all that was charged in dollars",
    "avg_distance_miles": "Mean distance",
    "avg_duration_minutes": "Mean of the trips' whole minutes",
    "avg_fare": "Mean metered fare in dollars",
    "avg_total": "Mean of all that was charged in dollars",
}


def add_column_comments(df: DataFrame) -> DataFrame:
    """Attach each column's description as comment metadata."""
    comments = {name: {"comment": COLUMN_DESCRIPTIONS[name]} for name in df.columns}
    return df.select(
        [col(name).alias(name, metadata=comments[name]) for name in comments]
    )
