-- drop_result_keys: result rows of the job, stated over the raw input tables.
select distinct file_key, 'inference-results/' || replace(url_decode(replace(file_key, '+', ' ')), '.json', '_results.json') as result_key from topic_drops
