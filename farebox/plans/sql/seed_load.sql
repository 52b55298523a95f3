SELECT CAST(locationid AS INTEGER) AS locationid, borough, zone, service_zone FROM taxi_zones
