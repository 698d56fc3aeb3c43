-- Each coordinate-rich trip with the list of the six rules and whether it fails them.
SELECT trip_id, vendor_id, pickup_datetime, dropoff_datetime, [
    {'check_name': 'Fare Amount Range', 'failed': fare_amount < 0 OR fare_amount > 1000 OR isnan(fare_amount)},
    {'check_name': 'Trip Distance Range', 'failed': trip_distance <= 0 OR trip_distance > 100 OR isnan(trip_distance)},
    {'check_name': 'Passenger Count Range', 'failed': passenger_count < 1 OR passenger_count > 6},
    {'check_name': 'Datetime Logic', 'failed': pickup_datetime >= dropoff_datetime},
    {'check_name': 'GPS Coordinates', 'failed':
        pickup_latitude < 40.4 OR pickup_latitude > 41.0 OR pickup_longitude < -74.3 OR pickup_longitude > -73.7
        OR isnan(pickup_latitude) OR isnan(pickup_longitude)},
    {'check_name': 'Total Amount Calculation', 'failed': isnan(total_amount + charges) OR abs(
        round(try_cast(total_amount AS DECIMAL(24, 6)), 2) - round(try_cast(charges AS DECIMAL(24, 6)), 2)) > 0.10}
] AS results
FROM (
    SELECT *, fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge AS charges
    FROM geo_trips
)
