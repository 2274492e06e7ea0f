-- The rows of member_segments, without their segments.
SELECT sk_ticket,
       (DATE '2026-06-15' - min(joined))::INTEGER AS tenure_days,
       coalesce(max(checkin_count), 0) * 30.44 / greatest(tenure_days, 30) AS visits_per_month,
       coalesce(max(recurr_avg_dues), 0)::DOUBLE AS dues
FROM $classified_memberships
WHERE sk_ticket IS NOT NULL
  AND joined <= DATE '2026-06-15' AND coalesce(ended > DATE '2026-06-15', true)
GROUP BY sk_ticket
