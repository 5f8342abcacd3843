WITH RECURSIVE usage AS (
    SELECT site_id, machine, program,
           5 * count(*) >= sum(count(*)) OVER (PARTITION BY site_id, machine) AS regular
    FROM ${production_cycles}
    GROUP BY site_id, machine, program
), links AS (
    SELECT DISTINCT a.program, b.program AS other
    FROM usage a JOIN usage b USING (site_id, machine)
    WHERE a.regular AND b.regular
), reach AS (
    SELECT * FROM links
    UNION
    SELECT r.program, l.other FROM reach r JOIN links l ON l.program = r.other
), members AS (
    SELECT site_id, machine, count(DISTINCT r.program) AS regular_programs,
           coalesce('program ' || min(other), 'machine ' || site_id || ' ' || machine) AS family
    FROM usage u LEFT JOIN reach r ON u.regular AND r.program = u.program
    GROUP BY site_id, machine
)
SELECT site_id, machine, regular_programs,
       first(site_id) OVER (PARTITION BY family ORDER BY machine, site_id) AS family_site_id,
       min(machine) OVER (PARTITION BY family) AS family_machine,
       count(*) OVER (PARTITION BY family) AS family_size,
       count(DISTINCT site_id) OVER (PARTITION BY family) AS family_sites
FROM members
