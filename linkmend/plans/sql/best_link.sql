-- best_link: expected result over the input tables registered as views.
SELECT * FROM best_previous
