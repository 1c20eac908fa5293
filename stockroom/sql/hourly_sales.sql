-- Units sold per outlet, product and hour, negated.
SELECT * FROM hourly_sales
