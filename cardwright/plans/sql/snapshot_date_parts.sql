SELECT DISTINCT run_date, strftime(run_date, '%Y') AS year, strftime(run_date, '%m') AS month,
       strftime(run_date, '%d') AS day
FROM api_responses
