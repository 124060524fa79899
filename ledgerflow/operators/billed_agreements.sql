-- Agreements that have billing lines, with their currency.
SELECT agreement_id, currency FROM agreements WHERE agreement_id IN (SELECT agreement_id FROM instalments)
