-- uses: paper_id_slots, lost_requests, current_paper_records
SELECT slots.run_id, batch_no, slot, slots.paper_id,
    lost.run_id IS NULL AS ok,
    record_seq IS NOT NULL AS found,
    record_seq, title, citation_count
FROM paper_id_slots AS slots
LEFT JOIN lost_requests AS lost ON lost.run_id = slots.run_id AND endpoint = 'paper' AND request_no = batch_no
LEFT JOIN current_paper_records AS known ON known.paper_id = if(lost.run_id IS NULL, slots.paper_id, NULL)
