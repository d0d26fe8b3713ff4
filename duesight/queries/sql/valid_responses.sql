SELECT *, status IN ('Already Paid', 'Claim_Expired') AS paid, status = 'Denied' AS denied,
       status IN ('Pending', 'Fulfilled', 'Broken', 'Partially Paid') AS promise
FROM responses
WHERE status NOT IN ('', 'Terminated')
