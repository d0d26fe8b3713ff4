-- uses: all_attempts
SELECT channel, carrier_code,
       (SELECT arg_min(disposition, rule_no) FROM disposition_rules r
        WHERE r.rule_set = 'carrier' AND match_kind = 'code' AND keyword = carrier_code)
           AS carrier_label,
       count(*) AS attempts, count(DISTINCT loanmstid) AS loans
FROM (SELECT *, regexp_replace(ltrim(upper(trim(coalesce(source_text, ''), {space})), '0123456789'),
                               '[^A-Z0-9]', '', 'g') AS carrier_code
      FROM all_attempts WHERE channel <> 'WhatsApp' AND NOT connected)
GROUP BY channel, carrier_code
