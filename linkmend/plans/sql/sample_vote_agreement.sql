-- sample_vote_agreement: expected result over the input tables registered as views.
SELECT v.domain, v.needs_fix AS sample_flag, r.n_broken >= ceil(r.n_urls / 2.0) AS full_flag,
       v.needs_fix = (r.n_broken >= ceil(r.n_urls / 2.0)) AS agree, r.broken_share
FROM vote v JOIN rate r ON v.domain = r.domain
