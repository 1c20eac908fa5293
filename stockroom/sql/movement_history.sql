-- Every stock event on one time axis.
SELECT * FROM movement_history
