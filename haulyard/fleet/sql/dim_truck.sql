-- The truck register with all its versions.
SELECT * FROM truck_master
