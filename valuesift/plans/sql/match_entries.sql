-- Each row of "matches" with its text entry.
SELECT *,
       code || ' ' || coalesce(company_name, '') || ' ¥'
       || format('{:,}', printf('%.0f', price)::HUGEINT) || chr(10)
       || printf('  PER:%.1f PBR:%.2f ROE:%.1f%% 売上成長:%.1f%% 営業利益成長:%.1f%%',
                 per, pbr, roe, sales_growth, op_growth) AS entry
FROM matches
