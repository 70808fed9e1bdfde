-- The clean trips with the deployed forest's prediction and its error.
SELECT trip.*, prediction, tip_amount - prediction AS residual
FROM split_trips AS trip
JOIN forest_predictions AS scored ON scored.split = trip.split AND id = record_no
