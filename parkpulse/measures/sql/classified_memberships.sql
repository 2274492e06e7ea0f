-- Membership rows of any location, with short names for their dates and the common tests.
SELECT *,
       sk_date_join AS joined,
       sk_date_termination AS ended,
       conv_type IN ('Online Sales', 'Venue Manager') AS online,
       coalesce(cancel_reason = 'Upgraded', false) AS upgraded,
       coalesce(ended IS NOT NULL AND cancel_reason <> 'Upgraded', false) AS churned,
       cancel_reason IN ('Payment Issue', 'Lapsed') AS involuntary
FROM fact_membership
