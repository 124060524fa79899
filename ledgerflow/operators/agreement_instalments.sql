-- Billing lines with their agreement terms.
SELECT i.instalment_id, i.agreement_id, g.customer_id, i.seq_no, i.amount, i.paid, i.billed_at, i.paid_at,
  g.eom_terms, g.credit_days, g.bonus_from, g.bonus_to, g.term_months
FROM instalments i JOIN agreements g ON g.agreement_id = i.agreement_id
