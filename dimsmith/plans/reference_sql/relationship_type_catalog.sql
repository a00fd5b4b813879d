-- Rows per relationship type id, decoded when the id is a known classification.
with known(cl_txt) as (
    values ('CL|IP_X_IP_TP|IP_X_OU'), ('CL|IP_X_CL_TP|IP_X_LO_TP'), ('CL|AR_X_PD_TP|MASTER_PRODUCT'),
           ('CL|AR_X_IP_TP|AR_X_CST'), ('CL|AR_X_IP_TP|AR_X_OU')
), t as (
    select 'ipx_ip_rltnp' as tbl_nm, ipx_ip_rltnp_tp_id as type_id from ipx_ip_rltnp
    union all select 'arx_pd_rltnp', arx_pd_rltnp_tp_id from arx_pd_rltnp
    union all select 'arx_ip_rltnp', arx_ip_rltnp_tp_id from arx_ip_rltnp
)
select t.tbl_nm, t.type_id, k.cl_txt, count(*) as link_rows
from t left join known k on sha256(k.cl_txt) = t.type_id
group by t.tbl_nm, t.type_id, k.cl_txt
